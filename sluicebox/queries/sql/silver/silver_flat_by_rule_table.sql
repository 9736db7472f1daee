SELECT table_name, record_id, source_file_name,
    CASE WHEN NOT is_refused THEN broken_stored = '' END AS is_valid,
    CASE WHEN NOT is_refused THEN broken_stored END AS failed_rules
FROM stored_rule_fates
WHERE NOT is_change
