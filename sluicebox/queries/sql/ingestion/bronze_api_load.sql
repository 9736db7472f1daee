SELECT folder AS source_system, file_path AS source_file_name, record_id, record_date, record_text,
    record_status, order_id, customer_id, product_id, rating, delivered_date
FROM (
    SELECT folder, file_path, record ->> 'shipment_id' AS record_id, record ->> 'shipped_date' AS record_date,
        record ->> 'carrier' AS record_text, record ->> 'shipment_status' AS record_status,
        integers['order_id'] AS order_id, record ->> 'delivered_date' AS delivered_date
    FROM json_records
    WHERE folder = 'shipments_api'
    UNION ALL BY NAME
    SELECT folder, file_path, record ->> 'review_id' AS record_id, record ->> 'review_date' AS record_date,
        record ->> 'review_text' AS record_text, integers['customer_id'] AS customer_id,
        integers['product_id'] AS product_id, integers['rating'] AS rating
    FROM json_records
    WHERE folder = 'product_reviews_api'
    UNION ALL BY NAME
    SELECT folder, file_path, record ->> 'ticket_id' AS record_id, record ->> 'created_date' AS record_date,
        record ->> 'issue_type' AS record_text, record ->> 'status' AS record_status,
        integers['order_id'] AS order_id, integers['customer_id'] AS customer_id
    FROM json_records
    WHERE folder = 'support_tickets_api'
)
