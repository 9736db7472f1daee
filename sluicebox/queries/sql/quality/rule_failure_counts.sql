SELECT table_name, column_name, rule_type, rule_value, count(row_id) AS checked_count,
    count(row_id) FILTER (holds IS NOT TRUE) AS failed_count,
    count(row_id) FILTER (holds IS NULL OR operand IS NULL) AS null_count
FROM (SELECT * FROM stored_rule_results UNION ALL BY NAME SELECT * FROM usable_rules)
GROUP BY ALL
