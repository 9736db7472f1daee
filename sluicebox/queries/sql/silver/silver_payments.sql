SELECT * EXCLUDE (shipped)
FROM typed_payments
WHERE list_bool_and([holds IS TRUE FOR holds IN map_values(shipped)])
