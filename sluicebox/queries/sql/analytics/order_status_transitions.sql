WITH stays AS (
    SELECT *
    FROM gold_fact_orders
    WHERE NOT is_deleted AND order_status IS NOT NULL
    QUALIFY order_status IS DISTINCT FROM lag(order_status) OVER (PARTITION BY order_id ORDER BY cdc_lsn, source_file_name)
), moves AS (
    SELECT order_status AS from_status, lead(order_status) OVER history AS to_status,
        (epoch_us(lead(cdc_event_timestamp) OVER history) - epoch_us(cdc_event_timestamp)) / 3600e6 AS hours
    FROM stays
    WINDOW history AS (PARTITION BY order_id ORDER BY cdc_lsn, source_file_name)
)
SELECT from_status, to_status, count(*) AS transition_count, avg(hours) AS avg_hours,
    median(hours) AS median_hours, max(hours) AS max_hours
FROM moves
WHERE to_status IS NOT NULL
GROUP BY ALL
