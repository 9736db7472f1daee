WITH clicks AS (
    SELECT user_id, event_time, event_name,
        epoch(event_time) - lag(epoch(event_time)) OVER (PARTITION BY user_id ORDER BY event_time) AS pause
    FROM silver_clickstream_logs
    WHERE event_time IS NOT NULL AND user_id IS NOT NULL
)
SELECT user_id, min(event_time) AS session_start, max(event_time) AS session_end, count(*) AS event_count,
    count(*) FILTER (event_name = 'ADD_TO_CART') AS cart_count,
    count(*) FILTER (event_name = 'CHECKOUT_STARTED') AS checkout_count
FROM (SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY user_id ORDER BY event_time) AS visit FROM clicks)
GROUP BY user_id, visit
