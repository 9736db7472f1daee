SELECT order_id, o.customer_id, order_date, total_amount, version_lsn, v.city AS customer_city,
    v.state AS customer_state, v.is_current AS version_is_current
FROM live_orders AS o
LEFT JOIN gold_dim_customer_scd2 AS v
    ON v.customer_id = o.customer_id AND valid_from <= order_date AND order_date < coalesce(valid_to, 'infinity')
QUALIFY 1 = row_number() OVER (PARTITION BY order_id ORDER BY version_lsn DESC)
