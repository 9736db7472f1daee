SELECT table_name, source_file_name, TRY_CAST(record_id AS BIGINT) AS record_id,
    if(broken_stored = '', 'released', 'held') AS outcome
FROM stored_rule_fates
WHERE is_change AND len(broken_shipped) > 0
