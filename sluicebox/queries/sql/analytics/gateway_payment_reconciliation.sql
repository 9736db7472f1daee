WITH gateway AS (
    SELECT payment_id, gateway_status, amount AS gateway_amount
    FROM silver_payment_gateway_logs
    JOIN (VALUES
        (1, 'PAYMENT_REQUEST', 'PENDING'),
        (2, 'PAYMENT_FAILED', 'FAILED'),
        (3, 'PAYMENT_SUCCESS', 'SUCCESS'),
        (4, 'REFUND_INITIATED', 'REFUNDED')
    ) AS meanings(place, event_name, gateway_status) USING (event_name)
    WHERE payment_id IS NOT NULL AND event_time IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY payment_id ORDER BY event_time DESC, place DESC, amount DESC)
)
SELECT payment_id, payment_status AS db_status, amount AS db_amount, gateway_status, gateway_amount,
    CASE
        WHEN gateway_status IS NULL THEN 'DB_ONLY'
        WHEN db_status IS NULL THEN 'GATEWAY_ONLY'
        WHEN db_status <> gateway_status THEN 'STATUS_DIFFERS'
        WHEN db_amount IS DISTINCT FROM gateway_amount THEN 'AMOUNT_DIFFERS'
        ELSE 'MATCH'
    END AS verdict
FROM live_payments
FULL JOIN gateway USING (payment_id)
