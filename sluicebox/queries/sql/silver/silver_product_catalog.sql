SELECT * EXCLUDE (shipped)
FROM typed_product_catalog
WHERE list_bool_and([holds IS TRUE FOR holds IN map_values(shipped)])
