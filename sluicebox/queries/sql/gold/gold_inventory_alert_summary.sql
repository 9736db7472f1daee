SELECT product_id, warehouse_location, stock_quantity, reorder_level,
    CASE
        WHEN stock_quantity = 0 THEN 'OUT_OF_STOCK'
        WHEN stock_quantity <= reorder_level THEN 'LOW_STOCK'
        ELSE 'OK'
    END AS alert_status,
    greatest(reorder_level::BIGINT - stock_quantity, 0)::INTEGER AS shortfall
FROM silver_inventory_snapshot
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id, warehouse_location
    ORDER BY ingestion_timestamp DESC, source_file_name DESC, stock_quantity DESC, reorder_level DESC
)
