SELECT *, timezone('UTC', payment_date)::DATE AS payment_day
FROM gold_fact_payments
WHERE is_current AND NOT is_deleted
