-- The last record sent for each id of the six JSON record feeds.
SELECT *,
    record ->> CASE folder
        WHEN 'customer_feedback' THEN 'feedback_id'
        WHEN 'marketing_campaigns' THEN 'campaign_id'
        WHEN 'return_requests' THEN 'return_id'
        WHEN 'shipments_api' THEN 'shipment_id'
        WHEN 'product_reviews_api' THEN 'review_id'
        WHEN 'support_tickets_api' THEN 'ticket_id'
    END AS record_id
FROM json_records
WHERE record_id IS NOT NULL
QUALIFY 1 = row_number() OVER (PARTITION BY folder, record_id ORDER BY modified_at DESC, file_path DESC, place DESC)
