SELECT payment_id, order_id, amount, payment_status, payment_method, transaction_id, payment_date, cdc_lsn
FROM live_payments
