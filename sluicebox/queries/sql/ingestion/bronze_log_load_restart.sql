SELECT folder AS source_system, file_path AS source_file_name, line AS raw_line, load_run
FROM file_lines
JOIN (
    SELECT file_path, if(ntile(2) OVER (PARTITION BY folder ORDER BY file_path) = 1, 1, 3) AS load_run
    FROM visible_files
    WHERE folder IN ('clickstream_logs', 'app_events_logs', 'payment_gateway_logs')
) USING (file_path)
