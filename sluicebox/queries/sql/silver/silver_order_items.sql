SELECT * EXCLUDE (shipped)
FROM typed_order_items
WHERE list_bool_and([holds IS TRUE FOR holds IN map_values(shipped)])
