-- The outer joins give an empty table one row, whose file name is null.
WITH cells AS (
    SELECT table_name, file, member.key AS column_name, member.value ->> '$' AS text
    FROM (
        SELECT 'product_catalog' AS table_name, source_file_name AS file, to_json(t) AS record
        FROM (SELECT 1) LEFT JOIN product_catalog AS t ON true
        UNION ALL
        SELECT 'inventory_snapshot', source_file_name, to_json(t) FROM (SELECT 1) LEFT JOIN inventory_snapshot AS t ON true
        UNION ALL
        SELECT 'vendor_master', source_file_name, to_json(t) FROM (SELECT 1) LEFT JOIN vendor_master AS t ON true
    ), json_each(record) AS member
    WHERE member.key NOT IN ('source_file_name', 'ingestion_timestamp')
)
SELECT table_name, column_name, count(file) AS row_count, count(file) - count(text) AS null_count,
    count(DISTINCT text) AS distinct_count, count(*) FILTER (text LIKE ' %' OR text LIKE '% ') AS padded_count,
    max(length(text))::INTEGER AS max_length, first(text ORDER BY frequency DESC, text) AS top_value,
    max(frequency) AS top_count
FROM (SELECT *, count(text) OVER (PARTITION BY table_name, column_name, text) AS frequency FROM cells)
GROUP BY ALL
