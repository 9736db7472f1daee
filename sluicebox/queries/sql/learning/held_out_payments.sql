-- The payments that the failure model scores, with their true outcomes.
SELECT payment_id, is_failed
FROM live_payments
WHERE payment_day >= DATE '2026-04-01' AND payment_status <> 'PENDING'
