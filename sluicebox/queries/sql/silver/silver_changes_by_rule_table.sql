SELECT table_name, source_file_name, TRY_CAST(record_id AS BIGINT) AS record_id,
    CASE WHEN NOT is_refused THEN broken_stored = '' END AS is_valid,
    CASE WHEN NOT is_refused THEN broken_stored END AS failed_rules
FROM stored_rule_fates
WHERE is_change
