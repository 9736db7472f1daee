SELECT *,
    MAP {
        'product_id:not_null': product_id IS NOT NULL,
        'product_name:not_null': product_name IS NOT NULL,
        'mrp:greater_than': mrp > 0,
        'selling_price:greater_than': selling_price > 0,
        'selling_price:less_than_equal_column': selling_price <= mrp
    } AS shipped
FROM (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(product_id, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS product_id,
        TRY_CAST(regexp_extract(mrp, '^[\s\v]*([+-]?[\d.]+)[\s\v]*$', 1) AS DECIMAL(10, 2)) AS mrp,
        TRY_CAST(regexp_extract(selling_price, '^[\s\v]*([+-]?[\d.]+)[\s\v]*$', 1) AS DECIMAL(10, 2)) AS selling_price,
        CASE
            WHEN regexp_full_match(is_active, '(?i)[\s\v]*(true|t|yes|y|1)[\s\v]*') THEN true
            WHEN regexp_full_match(is_active, '(?i)[\s\v]*(false|f|no|n|0)[\s\v]*') THEN false
        END AS is_active
    )
    FROM product_catalog
)
