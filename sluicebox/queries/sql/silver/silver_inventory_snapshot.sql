SELECT * EXCLUDE (shipped)
FROM typed_inventory_snapshot
WHERE list_bool_and([holds IS TRUE FOR holds IN map_values(shipped)])
