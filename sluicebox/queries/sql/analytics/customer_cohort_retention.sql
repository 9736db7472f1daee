WITH dated AS (
    SELECT customer_id, total_amount, date_trunc('week', order_day)::DATE AS week,
        min(week) OVER (PARTITION BY customer_id) AS cohort_week
    FROM live_orders
    WHERE order_day IS NOT NULL
)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS week_number, cohort_size,
    count(DISTINCT customer_id) AS active_customers, active_customers / cohort_size AS retention,
    sum(total_amount) AS revenue
FROM dated
JOIN (SELECT cohort_week, count(DISTINCT customer_id) AS cohort_size FROM dated GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, week_number, cohort_size
