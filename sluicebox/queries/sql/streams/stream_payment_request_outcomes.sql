WITH requests AS (
    SELECT DISTINCT payment_id, event_time AS requested_at
    FROM silver_app_events_logs
    WHERE event_name = 'PAYMENT_INITIATED' AND payment_id IS NOT NULL AND event_time IS NOT NULL
), answers AS (
    SELECT * FROM silver_payment_gateway_logs WHERE event_name IN ('PAYMENT_SUCCESS', 'PAYMENT_FAILED')
)
SELECT requests.payment_id, requested_at, coalesce(event_name, 'NO_ANSWER') AS outcome,
    event_time AS answered_at, (epoch(event_time) - epoch(requested_at))::BIGINT AS latency_seconds
FROM requests
LEFT JOIN answers
    ON answers.payment_id = requests.payment_id
    AND event_time BETWEEN requested_at AND requested_at + INTERVAL 15 MINUTE
QUALIFY 1 = row_number() OVER (PARTITION BY requests.payment_id, requested_at ORDER BY event_time, event_name)
