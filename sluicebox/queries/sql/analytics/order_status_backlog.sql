WITH changes AS (
    SELECT *, timezone('UTC', cdc_event_timestamp)::DATE AS day FROM gold_fact_orders
), states AS (
    SELECT as_of_date, order_status, total_amount, is_deleted
    FROM changes
    JOIN (SELECT DISTINCT day AS as_of_date FROM changes) ON day <= as_of_date
    QUALIFY 1 = row_number() OVER (PARTITION BY as_of_date, order_id ORDER BY cdc_lsn DESC, source_file_name DESC)
)
SELECT as_of_date, order_status, count(*) AS order_count, sum(total_amount) AS total_amount
FROM states
WHERE NOT is_deleted
GROUP BY ALL
