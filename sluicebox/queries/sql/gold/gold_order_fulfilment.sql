WITH latest AS (
    SELECT * FROM judged_records
    WHERE is_valid AND coalesce(shipment_id, return_id) IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY shipment_id, return_id ORDER BY modified_at DESC, source_file_name DESC, place DESC) = 1
)
SELECT order_id, customer_id, order_status, order_date, paid_at, shipped_date, delivered_date, return_date,
    CASE
        WHEN return_date IS NOT NULL THEN 'returned'
        WHEN delivered_date IS NOT NULL THEN 'delivered'
        WHEN shipped_date IS NOT NULL THEN 'shipped'
        WHEN paid_at IS NOT NULL THEN 'paid'
        ELSE 'placed'
    END AS stage
FROM live_orders
LEFT JOIN (
    SELECT order_id, min(payment_date) AS paid_at
    FROM live_payments
    WHERE payment_status IN ('SUCCESS', 'REFUNDED')
    GROUP BY order_id
) USING (order_id)
LEFT JOIN (
    SELECT order_id, min(shipped_date) AS shipped_date,
        max(delivered_date) FILTER (shipment_status = 'DELIVERED') AS delivered_date,
        min(return_date) FILTER (return_status = 'APPROVED') AS return_date
    FROM latest
    GROUP BY order_id
) USING (order_id)
