WITH snapshots AS (
    SELECT *, timezone('UTC', ingestion_timestamp)::DATE AS day, dense_rank() OVER (ORDER BY day) AS number
    FROM silver_product_catalog
    QUALIFY 1 = row_number() OVER (
        PARTITION BY day, product_id
        ORDER BY ingestion_timestamp DESC, source_file_name DESC, product_name DESC, category DESC, brand DESC,
            vendor_id DESC, mrp DESC, selling_price DESC, is_active DESC
    )
)
SELECT days.day AS load_date, coalesce(a.product_id, b.product_id) AS product_id,
    CASE WHEN a.day IS NULL THEN 'added' WHEN b.day IS NULL THEN 'removed' ELSE 'changed' END AS change_type,
    if(change_type <> 'changed', '', concat_ws(',',
        CASE WHEN a.product_name IS DISTINCT FROM b.product_name THEN 'product_name' END,
        CASE WHEN a.category IS DISTINCT FROM b.category THEN 'category' END,
        CASE WHEN a.brand IS DISTINCT FROM b.brand THEN 'brand' END,
        CASE WHEN a.vendor_id IS DISTINCT FROM b.vendor_id THEN 'vendor_id' END,
        CASE WHEN a.mrp IS DISTINCT FROM b.mrp THEN 'mrp' END,
        CASE WHEN a.selling_price IS DISTINCT FROM b.selling_price THEN 'selling_price' END,
        CASE WHEN a.is_active IS DISTINCT FROM b.is_active THEN 'is_active' END
    )) AS changed_columns,
    a.selling_price AS old_selling_price, b.selling_price AS new_selling_price
FROM snapshots AS a
FULL JOIN snapshots AS b ON b.product_id = a.product_id AND b.number = a.number + 1
JOIN (SELECT DISTINCT day, number FROM snapshots) AS days ON days.number = coalesce(b.number, a.number + 1)
WHERE days.number > 1 AND (change_type <> 'changed' OR changed_columns <> '')
