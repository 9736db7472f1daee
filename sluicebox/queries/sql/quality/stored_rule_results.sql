-- Every usable stored rule against every row that it checks. `holds` is null where it is undecided.
SELECT row_id, table_name, column_name, rule_type, rule_value,
    record ->> column_name AS operand,
    TRY_CAST(operand AS DECIMAL(38, 12)) - TRY_CAST(rule_value AS DECIMAL(38, 12)) AS margin,
    CASE rule_type
        WHEN 'not_null' THEN operand IS NOT NULL
        WHEN 'greater_than' THEN margin > 0
        WHEN 'greater_than_equal' THEN margin >= 0
        WHEN 'less_than' THEN margin < 0
        WHEN 'less_than_equal' THEN margin <= 0
        WHEN 'less_than_equal_column' THEN operand::DECIMAL(38, 2) <= (record ->> rule_value)::DECIMAL(38, 2)
        WHEN 'allowed_values' THEN list_contains([trim(item) FOR item IN string_split(rule_value, ',')], operand)
        WHEN 'regex' THEN regexp_matches(operand, rule_value)
    END AS holds
FROM typed_rows
JOIN usable_rules USING (table_name)
WHERE column_name = id_column OR (record ->> 'is_deleted') IS DISTINCT FROM 'true'
