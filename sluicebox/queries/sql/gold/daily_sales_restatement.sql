-- Two full rebuilds, without and with the last seven days of loads.
WITH earlier_orders AS (
    SELECT *
    FROM silver_orders
    WHERE timezone('UTC', ingestion_timestamp)::DATE
        <= (SELECT timezone('UTC', max(ingestion_timestamp))::DATE - 7 FROM cdc_orders)
    QUALIFY NOT is_deleted AND 1 = row_number() OVER (PARTITION BY order_id ORDER BY cdc_lsn DESC, source_file_name DESC)
), earlier AS (
    SELECT make_timestamp(order_date_raw)::DATE AS sales_date, count(*) AS order_count, sum(total_amount) AS revenue
    FROM earlier_orders
    GROUP BY ALL
)
SELECT coalesce(earlier.sales_date, later.sales_date) AS sales_date,
    coalesce(earlier.order_count, 0) AS old_order_count, coalesce(later.order_count, 0) AS new_order_count,
    coalesce(earlier.revenue, 0) AS old_revenue, coalesce(later.revenue, 0) AS new_revenue,
    CASE WHEN old_order_count = 0 THEN 'added' WHEN new_order_count = 0 THEN 'removed' ELSE 'restated' END AS change_type
FROM earlier
FULL JOIN gold_daily_sales_summary AS later ON earlier.sales_date IS NOT DISTINCT FROM later.sales_date
WHERE old_order_count <> new_order_count OR old_revenue <> new_revenue
