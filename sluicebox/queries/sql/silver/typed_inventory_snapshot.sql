SELECT *,
    MAP {
        'product_id:not_null': product_id IS NOT NULL,
        'stock_quantity:greater_than_equal': stock_quantity >= 0
    } AS shipped
FROM (
    SELECT * REPLACE (
        TRY_CAST(regexp_extract(product_id, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS BIGINT) AS product_id,
        TRY_CAST(regexp_extract(stock_quantity, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER) AS stock_quantity,
        TRY_CAST(regexp_extract(reorder_level, '^[\s\v]*([+-]?\d+)[\s\v]*$', 1) AS INTEGER) AS reorder_level
    )
    FROM inventory_snapshot
)
