-- The quarantine without its `record_data`, whose formatting SQL does not fix.
SELECT table_name AS source_name, table_name, record_id, 'One or more DQ rules failed' AS error_reason,
    array_to_string(broken, ',') AS failed_rules, source_file_name, 'bronze_to_silver' AS stage
FROM typed_rows
WHERE len(broken) > 0
