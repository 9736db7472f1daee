-- Every data line of a CSV file, as a map of its non-empty fields by header name.
WITH split AS (
    SELECT folder, file_path, modified_at, row_number() OVER (PARTITION BY file_path ORDER BY number) AS place,
        [if(regexp_full_match(token, '"([^"]|"")*"'), replace(token[2:-2], '""', '"'), token)
            FOR token IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM file_lines
    WHERE trim(line) <> '' AND folder IN ('config', 'product_catalog', 'inventory_snapshot', 'vendor_master')
)
SELECT body.folder, file_path, body.modified_at,
    map_from_entries(list_sort([
        {key: coalesce(trim(header.cells[i]), '_c' || (i - 1)), value: body.cells[i]}
        FOR i IN generate_series(1, len(body.cells)) IF body.cells[i] <> ''
    ])) AS fields
FROM split AS body
JOIN split AS header USING (file_path)
WHERE header.place = 1 AND body.place > 1
