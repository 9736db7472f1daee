-- The rows of the active-user report, without the estimates.
SELECT timezone('UTC', event_time)::DATE AS activity_date, count(*) AS line_count
FROM silver_clickstream_logs
WHERE event_time IS NOT NULL AND user_id IS NOT NULL
GROUP BY ALL
