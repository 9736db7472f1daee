SELECT DISTINCT table_name, column_name, rule_type, rule_value
FROM rules_check
WHERE enabled AND verdict = 'ok'
