-- Every typed row with the usable stored rules that it breaks, and whether its table is refused.
SELECT table_name, record_id, source_file_name, is_change, broken AS broken_shipped,
    coalesce(labels, '') AS broken_stored,
    EXISTS (
        SELECT 1 FROM rules_check AS rule WHERE rule.table_name = t.table_name AND enabled AND verdict <> 'ok'
    ) AS is_refused
FROM typed_rows AS t
LEFT JOIN (
    SELECT row_id, array_to_string(list_sort(list(DISTINCT column_name || ':' || rule_type)), ',') AS labels
    FROM stored_rule_results
    WHERE holds IS NOT TRUE
    GROUP BY row_id
) USING (row_id)
