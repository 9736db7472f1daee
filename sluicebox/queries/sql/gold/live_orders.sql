SELECT *, timezone('UTC', order_date)::DATE AS order_day
FROM gold_fact_orders
WHERE is_current AND NOT is_deleted
