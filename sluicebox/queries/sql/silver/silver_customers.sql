SELECT * EXCLUDE (shipped)
FROM typed_customers
WHERE list_bool_and([holds IS TRUE FOR holds IN map_values(shipped)])
