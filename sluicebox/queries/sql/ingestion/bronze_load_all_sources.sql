SELECT source_system, file_path AS source_file_name,
    CASE file_format
        WHEN 'text' THEN all_lines
        WHEN 'csv' THEN greatest(filled_lines - 1, 0)
        ELSE coalesce(len(records), 0)
    END AS row_count,
    file_format = 'json' AND records IS NULL AS is_malformed
FROM json_documents
JOIN source_registry_refresh ON source_name = folder
JOIN (
    SELECT file_path, count(*) AS all_lines, count(*) FILTER (trim(line) <> '') AS filled_lines
    FROM file_lines
    GROUP BY file_path
) USING (file_path)
