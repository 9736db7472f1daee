WITH delivered AS (
    SELECT *, row_number() OVER (PARTITION BY table_name, cells ORDER BY ingestion_timestamp, source_file_name) AS copy
    FROM (
        SELECT 'product_catalog' AS table_name, source_file_name, ingestion_timestamp,
            [product_id, product_name, category, brand, vendor_id, mrp, selling_price, is_active] AS cells
        FROM product_catalog
        UNION ALL
        SELECT 'inventory_snapshot', source_file_name, ingestion_timestamp,
            [inventory_id, product_id, warehouse_location, stock_quantity, reorder_level, last_updated]
        FROM inventory_snapshot
        UNION ALL
        SELECT 'vendor_master', source_file_name, ingestion_timestamp,
            [vendor_id, vendor_name, vendor_city, vendor_state, vendor_contact_email, is_active]
        FROM vendor_master
    )
)
SELECT table_name, source_file_name, min(ingestion_timestamp) AS ingestion_timestamp, count(*) AS row_count,
    count(*) FILTER (copy = 1) AS new_count, new_count / row_count AS new_share
FROM delivered
GROUP BY table_name, source_file_name
