SELECT gateway, to_timestamp(quarter * 900) AS window_start, to_timestamp(quarter * 900 + 3600) AS window_end,
    count(*) AS outcome_count, count(*) FILTER (event_name = 'PAYMENT_FAILED') AS failed_count,
    failed_count / outcome_count AS failure_rate,
    outcome_count >= 5 AND 2 * failed_count >= outcome_count AS is_alert
FROM (
    SELECT gateway, event_name, floor(epoch(event_time) / 900) - unnest([0, 1, 2, 3]) AS quarter
    FROM silver_payment_gateway_logs
    WHERE event_time IS NOT NULL AND gateway <> '' AND event_name IN ('PAYMENT_SUCCESS', 'PAYMENT_FAILED')
)
GROUP BY gateway, quarter
