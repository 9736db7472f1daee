SELECT table_name, count(row_id) AS source_count,
    count(row_id) FILTER (len(broken) = 0) AS target_count,
    count(row_id) FILTER (list_contains(map_values(shipped), false)) AS failed_count,
    source_count - target_count - failed_count AS difference_count,
    if(difference_count = 0, 'PASS', 'FAIL') AS validation_status
FROM (SELECT DISTINCT table_name FROM ruled_columns)
LEFT JOIN typed_rows USING (table_name)
GROUP BY table_name
