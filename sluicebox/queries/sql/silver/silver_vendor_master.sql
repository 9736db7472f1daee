SELECT * EXCLUDE (shipped)
FROM typed_vendor_master
WHERE list_bool_and([holds IS TRUE FOR holds IN map_values(shipped)])
