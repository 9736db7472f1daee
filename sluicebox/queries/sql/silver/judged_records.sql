-- Every typed record under the rule file's enabled rules, which are taken to be usable.
WITH results AS (
    SELECT source_file_name, place, column_name || ':' || rule_type AS label,
        to_json(typed) ->> column_name AS operand,
        TRY_CAST(operand AS DECIMAL(38, 12)) - TRY_CAST(rule_value AS DECIMAL(38, 12)) AS margin,
        CASE rule_type
            WHEN 'not_null' THEN operand IS NOT NULL
            WHEN 'greater_than' THEN margin > 0
            WHEN 'greater_than_equal' THEN margin >= 0
            WHEN 'less_than' THEN margin < 0
            WHEN 'less_than_equal' THEN margin <= 0
            WHEN 'less_than_equal_column' THEN operand::DECIMAL(38, 2) <= (to_json(typed) ->> rule_value)::DECIMAL(38, 2)
            WHEN 'allowed_values' THEN list_contains([trim(item) FOR item IN string_split(rule_value, ',')], operand)
            WHEN 'regex' THEN regexp_matches(operand, rule_value)
        END AS holds
    FROM typed_records AS typed
    JOIN rules_load USING (table_name)
    WHERE enabled
)
SELECT table_name, source_file_name, feedback_id, campaign_id, return_id, shipment_id, review_id, ticket_id,
    customer_id, order_id, product_id, rating, feedback_text, feedback_channel, feedback_date, campaign_name, channel,
    start_date, end_date, budget, target_city, target_customer_type, return_reason, return_status, refund_amount,
    return_date, carrier, tracking_id, shipment_status, shipped_date, delivered_date, review_text, review_date,
    issue_type, priority, status, created_date, labels IS NULL AS is_valid, coalesce(labels, '') AS failed_rules,
    modified_at, place
FROM typed_records
LEFT JOIN (
    SELECT source_file_name, place, string_agg(DISTINCT label, ',' ORDER BY label) AS labels
    FROM results
    WHERE holds IS NOT TRUE
    GROUP BY ALL
) USING (source_file_name, place)
