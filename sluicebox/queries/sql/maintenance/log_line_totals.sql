-- What compacting the logs may not change.
SELECT source_system, count(*) AS row_count, count(DISTINCT raw_line) AS distinct_lines,
    sum(strlen(raw_line))::BIGINT AS line_bytes, count(DISTINCT source_file_name) AS source_files
FROM log_lines
GROUP BY ALL
