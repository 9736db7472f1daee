-- DuckDB's patterns lack Java's look-around and back references, so this holds for the rest only.
SELECT rule.table_name, rule.column_name, rule_type, rule_value, enabled,
    CASE
        WHEN (rule.table_name IN (SELECT table_name FROM ruled_columns)) IS NOT TRUE THEN 'unknown_table'
        WHEN own.kind IS NULL THEN 'unknown_column'
        WHEN rule_type = 'not_null' THEN 'ok'
        WHEN needs IS NULL THEN 'unknown_type'
        WHEN needs <> own.kind THEN 'wrong_column_type'
        WHEN CASE rule_type
            WHEN 'allowed_values' THEN rule_value IS NOT NULL
            WHEN 'regex' THEN try(regexp_matches('', rule_value)) IS NOT NULL
            WHEN 'less_than_equal_column' THEN other.kind = 'number'
            ELSE regexp_full_match(rule_value, ' *[+-]?(\d+\.?\d*|\.\d+) *')
        END THEN 'ok'
        ELSE 'bad_value'
    END AS verdict
FROM (
    SELECT *,
        CASE
            WHEN rule_type IN ('allowed_values', 'regex') THEN 'text'
            WHEN rule_type IN (
                'greater_than', 'greater_than_equal', 'less_than', 'less_than_equal', 'less_than_equal_column'
            ) THEN 'number'
        END AS needs
    FROM quality_rules
) AS rule
LEFT JOIN ruled_columns AS own ON own.table_name = rule.table_name AND own.column_name = rule.column_name
LEFT JOIN ruled_columns AS other ON other.table_name = rule.table_name AND other.column_name = rule.rule_value
