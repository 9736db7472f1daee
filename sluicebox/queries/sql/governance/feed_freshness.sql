WITH loads AS (
    SELECT DISTINCT table_name, timezone('UTC', ingestion_timestamp)::DATE AS load_date
    FROM (
        SELECT table_name, ingestion_timestamp FROM change_events
        UNION ALL SELECT 'product_catalog', ingestion_timestamp FROM product_catalog
        UNION ALL SELECT 'inventory_snapshot', ingestion_timestamp FROM inventory_snapshot
        UNION ALL SELECT 'vendor_master', ingestion_timestamp FROM vendor_master
        UNION ALL SELECT source_system, ingestion_timestamp FROM log_lines
            WHERE source_system IN ('clickstream_logs', 'app_events_logs', 'payment_gateway_logs')
        UNION ALL SELECT table_name, modified_at FROM typed_records
    )
)
SELECT table_name, count(load_date) AS load_days, max(load_date) AS last_load_date, max(pause)::INTEGER AS longest_pause_days,
    (max(max(load_date)) OVER () - last_load_date)::INTEGER AS days_behind,
    coalesce(days_behind > coalesce(longest_pause_days, 1), true) AS is_stale
FROM (SELECT *, load_date - lag(load_date) OVER (PARTITION BY table_name ORDER BY load_date) AS pause FROM loads)
RIGHT JOIN (
    SELECT unnest([
        'customers', 'orders', 'order_items', 'payments', 'product_catalog', 'inventory_snapshot', 'vendor_master',
        'clickstream_logs', 'app_events_logs', 'payment_gateway_logs', 'customer_feedback', 'marketing_campaigns',
        'return_requests', 'shipments_api', 'product_reviews_api', 'support_tickets_api']) AS table_name
) USING (table_name)
GROUP BY table_name
