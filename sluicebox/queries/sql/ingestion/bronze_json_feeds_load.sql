SELECT folder AS source_system, file_path AS source_file_name, record_id, record_date, record_text,
    customer_id, order_id, product_id, rating, budget, refund_amount, return_status, target_city
FROM (
    SELECT folder, file_path, record ->> 'feedback_id' AS record_id, record ->> 'feedback_date' AS record_date,
        record ->> 'feedback_text' AS record_text, integers['customer_id'] AS customer_id,
        integers['order_id'] AS order_id, integers['rating'] AS rating
    FROM json_records
    WHERE folder = 'customer_feedback'
    UNION ALL BY NAME
    SELECT folder, file_path, record ->> 'campaign_id' AS record_id, record ->> 'start_date' AS record_date,
        record ->> 'campaign_name' AS record_text, integers['budget'] AS budget,
        record ->> '$.target_segment.city' AS target_city
    FROM json_records
    WHERE folder = 'marketing_campaigns'
    UNION ALL BY NAME
    SELECT folder, file_path, record ->> 'return_id' AS record_id, record ->> 'return_date' AS record_date,
        record ->> 'return_reason' AS record_text, integers['customer_id'] AS customer_id,
        integers['order_id'] AS order_id, integers['product_id'] AS product_id,
        TRY_CAST((record -> 'refund_amount')::VARCHAR AS DOUBLE) AS refund_amount,
        record ->> 'return_status' AS return_status
    FROM json_records
    WHERE folder = 'return_requests'
)
