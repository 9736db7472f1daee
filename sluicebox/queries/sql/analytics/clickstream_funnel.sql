WITH clicks AS (
    SELECT * FROM silver_clickstream_logs WHERE event_time IS NOT NULL AND session_id <> ''
), viewing AS (
    SELECT session_id, timezone('UTC', min(event_time))::DATE AS session_date, min(user_id) AS shopper,
        min(event_time) FILTER (event_name = 'PAGE_VIEW') AS viewed_at
    FROM clicks
    GROUP BY session_id
), carting AS (
    SELECT *, (SELECT min(event_time) FROM clicks
        WHERE session_id = s.session_id AND event_name = 'ADD_TO_CART' AND event_time >= viewed_at) AS carted_at
    FROM viewing AS s
), paying AS (
    SELECT *, (SELECT min(event_time) FROM clicks
        WHERE session_id = s.session_id AND event_name = 'CHECKOUT_STARTED' AND event_time >= carted_at) AS paid_at
    FROM carting AS s
), ordering AS (
    SELECT *, (SELECT min(event_time) FROM silver_app_events_logs
        WHERE customer_id = shopper AND event_name = 'ORDER_CREATED'
            AND event_time BETWEEN paid_at AND paid_at + INTERVAL 10 MINUTE) AS ordered_at
    FROM paying
)
SELECT session_date, count(*) AS session_count, count(viewed_at) AS viewed, count(carted_at) AS carted,
    count(paid_at) AS checked_out, count(ordered_at) AS ordered
FROM ordering
GROUP BY ALL
