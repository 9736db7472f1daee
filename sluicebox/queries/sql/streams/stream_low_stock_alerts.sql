SELECT product_id, timezone('UTC', event_time)::DATE AS alert_date, min(event_time) AS first_seen,
    min(stock_quantity) AS lowest_stock, product_name, vendor_id, vendor_contact_email
FROM silver_app_events_logs
LEFT JOIN gold_dim_product_scd1 USING (product_id)
LEFT JOIN gold_dim_vendor USING (vendor_id)
WHERE event_name = 'LOW_STOCK' AND event_time IS NOT NULL AND product_id IS NOT NULL
GROUP BY ALL
