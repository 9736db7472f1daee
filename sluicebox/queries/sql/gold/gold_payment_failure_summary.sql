SELECT payment_day, payment_method, count(*) AS payment_count, count(*) FILTER (is_failed) AS failed_count,
    coalesce(sum(amount) FILTER (is_failed), 0) AS failed_amount, failed_count / payment_count AS failure_rate
FROM live_payments
GROUP BY payment_day, payment_method
