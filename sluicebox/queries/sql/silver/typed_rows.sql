-- The typed rows of all seven ruled tables in one shape, each with its columns as JSON.
SELECT row_number() OVER () AS row_id, *, record ->> id_column AS record_id,
    record ->> 'source_file_name' AS source_file_name, json_exists(record, 'is_deleted') AS is_change,
    list_sort([rule.key FOR rule IN map_entries(shipped) IF rule.value IS NOT TRUE]) AS broken
FROM (
    SELECT 'customers' AS table_name, 'customer_id' AS id_column, shipped, to_json(t) AS record FROM typed_customers AS t
    UNION ALL SELECT 'orders', 'order_id', shipped, to_json(t) FROM typed_orders AS t
    UNION ALL SELECT 'order_items', 'order_item_id', shipped, to_json(t) FROM typed_order_items AS t
    UNION ALL SELECT 'payments', 'payment_id', shipped, to_json(t) FROM typed_payments AS t
    UNION ALL SELECT 'product_catalog', 'product_id', shipped, to_json(t) FROM typed_product_catalog AS t
    UNION ALL SELECT 'inventory_snapshot', 'inventory_id', shipped, to_json(t) FROM typed_inventory_snapshot AS t
    UNION ALL SELECT 'vendor_master', 'vendor_id', shipped, to_json(t) FROM typed_vendor_master AS t
)
