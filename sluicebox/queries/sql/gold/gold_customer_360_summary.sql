SELECT spend.*, first_name, last_name, email, phone, city, state, country
FROM (
    SELECT customer_id, count(*) AS order_count, sum(total_amount) AS total_spend,
        total_spend::DOUBLE / order_count AS avg_order_value,
        min(order_date) AS first_order_at, max(order_date) AS last_order_at
    FROM live_orders
    GROUP BY customer_id
) AS spend
LEFT JOIN (SELECT * FROM gold_dim_customer_scd2 WHERE is_current) USING (customer_id)
