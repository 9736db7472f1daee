-- The typed records of the six JSON and API feeds.
WITH dated AS (
    SELECT *, map(json_keys(record), [
        TRY_CAST(regexp_extract(json_extract_string(record, '/' || name), '^\d{4}-\d\d-\d\d$') AS DATE)
        FOR name IN json_keys(record)
    ]) AS dates
    FROM json_records
)
SELECT folder AS table_name, file_path AS source_file_name, modified_at, place,
    record ->> 'feedback_id' AS feedback_id, integers['customer_id'] AS customer_id,
    integers['order_id'] AS order_id, integers['rating'] AS rating, record ->> 'feedback_text' AS feedback_text,
    record ->> 'feedback_channel' AS feedback_channel, dates['feedback_date'] AS feedback_date
FROM dated
WHERE folder = 'customer_feedback'
UNION ALL BY NAME
SELECT folder AS table_name, file_path AS source_file_name, modified_at, place,
    record ->> 'campaign_id' AS campaign_id, record ->> 'campaign_name' AS campaign_name,
    record ->> 'channel' AS channel, dates['start_date'] AS start_date, dates['end_date'] AS end_date,
    integers['budget'] AS budget, record ->> '$.target_segment.city' AS target_city,
    record ->> '$.target_segment.customer_type' AS target_customer_type
FROM dated
WHERE folder = 'marketing_campaigns'
UNION ALL BY NAME
SELECT folder AS table_name, file_path AS source_file_name, modified_at, place, record ->> 'return_id' AS return_id,
    integers['order_id'] AS order_id, integers['product_id'] AS product_id, integers['customer_id'] AS customer_id,
    record ->> 'return_reason' AS return_reason, record ->> 'return_status' AS return_status,
    TRY_CAST((record -> 'refund_amount')::VARCHAR AS DECIMAL(10, 2)) AS refund_amount,
    dates['return_date'] AS return_date
FROM dated
WHERE folder = 'return_requests'
UNION ALL BY NAME
SELECT folder AS table_name, file_path AS source_file_name, modified_at, place,
    record ->> 'shipment_id' AS shipment_id, integers['order_id'] AS order_id, record ->> 'carrier' AS carrier,
    record ->> 'tracking_id' AS tracking_id, record ->> 'shipment_status' AS shipment_status,
    dates['shipped_date'] AS shipped_date, dates['delivered_date'] AS delivered_date
FROM dated
WHERE folder = 'shipments_api'
UNION ALL BY NAME
SELECT folder AS table_name, file_path AS source_file_name, modified_at, place, record ->> 'review_id' AS review_id,
    integers['product_id'] AS product_id, integers['customer_id'] AS customer_id, integers['rating'] AS rating,
    record ->> 'review_text' AS review_text, dates['review_date'] AS review_date
FROM dated
WHERE folder = 'product_reviews_api'
UNION ALL BY NAME
SELECT folder AS table_name, file_path AS source_file_name, modified_at, place, record ->> 'ticket_id' AS ticket_id,
    integers['customer_id'] AS customer_id, integers['order_id'] AS order_id, record ->> 'issue_type' AS issue_type,
    record ->> 'priority' AS priority, record ->> 'status' AS status, dates['created_date'] AS created_date
FROM dated
WHERE folder = 'support_tickets_api'
