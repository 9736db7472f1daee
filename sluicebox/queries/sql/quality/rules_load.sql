SELECT fields['table_name'] AS table_name, fields['column_name'] AS column_name,
    fields['rule_type'] AS rule_type, fields['rule_value'] AS rule_value,
    fields['error_message'] AS error_message, fields['severity'] AS severity,
    CASE
        WHEN regexp_full_match(fields['enabled'], '(?i)\s*(true|t|yes|y|1)\s*') THEN true
        WHEN regexp_full_match(fields['enabled'], '(?i)\s*(false|f|no|n|0)\s*') THEN false
    END AS enabled
FROM csv_rows
WHERE file_path = 'config/data_quality_rules.csv'
