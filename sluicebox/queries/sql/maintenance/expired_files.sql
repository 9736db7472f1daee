SELECT file_path, folder AS source_folder, modified_at, age // 3600000000 AS age_hours,
    strlen(file_content) AS size_bytes
FROM (
    SELECT *, (SELECT epoch_us(max(modified_at)) FROM raw_files) - epoch_us(modified_at) AS age
    FROM visible_files
    WHERE folder IS NOT NULL
    QUALIFY 1 < row_number() OVER (PARTITION BY folder ORDER BY modified_at DESC, file_path DESC)
)
WHERE age > 168 * 3600000000
