SELECT *, items_amount = total_amount AS items_match,
    CASE
        WHEN paid_amount = 0 THEN 'UNPAID'
        WHEN paid_amount < total_amount THEN 'UNDERPAID'
        WHEN paid_amount > total_amount THEN 'OVERPAID'
        ELSE 'PAID'
    END AS payment_state
FROM (
    SELECT order_id, order_status, total_amount,
        (SELECT coalesce(sum(item_total), 0) FROM live_items WHERE order_id = o.order_id) AS items_amount,
        (SELECT coalesce(sum(amount), 0) FROM live_payments
            WHERE order_id = o.order_id AND payment_status = 'SUCCESS') AS paid_amount,
        (SELECT coalesce(sum(amount), 0) FROM live_payments
            WHERE order_id = o.order_id AND payment_status = 'REFUNDED') AS refunded_amount
    FROM live_orders AS o
)
