-- The columns that rules may name, and what kind of value each one holds.
WITH tables(table_name, is_change, numbers, texts, others) AS (VALUES
    ('customers', true, ['customer_id'],
        ['first_name', 'last_name', 'email', 'phone', 'city', 'state', 'country'], ['created_at', 'updated_at']),
    ('orders', true, ['order_id', 'customer_id', 'order_date_raw', 'total_amount', 'updated_at_raw'],
        ['order_status', 'city', 'state'], []),
    ('order_items', true,
        ['order_item_id', 'order_id', 'product_id', 'quantity', 'unit_price', 'item_total', 'discount_amount'],
        [], ['created_at']),
    ('payments', true, ['payment_id', 'order_id', 'amount', 'payment_date_raw', 'updated_at_raw'],
        ['payment_status', 'payment_method', 'transaction_id'], []),
    ('product_catalog', false, ['product_id', 'mrp', 'selling_price'],
        ['product_name', 'category', 'brand', 'vendor_id'], ['is_active']),
    ('inventory_snapshot', false, ['product_id', 'stock_quantity', 'reorder_level'],
        ['inventory_id', 'warehouse_location', 'last_updated'], []),
    ('vendor_master', false, [],
        ['vendor_id', 'vendor_name', 'vendor_city', 'vendor_state', 'vendor_contact_email'], ['is_active'])
)
SELECT table_name, 'number' AS kind, unnest(numbers || if(is_change, ['cdc_lsn'], [])) AS column_name FROM tables
UNION ALL
SELECT table_name, 'text', unnest(texts || if(is_change, ['cdc_operation'], []) || ['source_file_name']) FROM tables
UNION ALL
SELECT table_name, 'other',
    unnest(others || if(is_change, ['cdc_event_timestamp', 'is_deleted'], []) || ['ingestion_timestamp'])
FROM tables
