WITH declared(folder, expected) AS (VALUES
    ('product_catalog',
        ['product_id', 'product_name', 'category', 'brand', 'vendor_id', 'mrp', 'selling_price', 'is_active']),
    ('inventory_snapshot',
        ['inventory_id', 'product_id', 'warehouse_location', 'stock_quantity', 'reorder_level', 'last_updated']),
    ('vendor_master',
        ['vendor_id', 'vendor_name', 'vendor_city', 'vendor_state', 'vendor_contact_email', 'is_active'])
), headers AS (
    SELECT folder, modified_at,
        [trim(name) FOR name IN string_split(arg_min(line, number) FILTER (trim(line) <> ''), ',')] AS sent
    FROM file_lines
    GROUP BY folder, file_path, modified_at
)
SELECT folder AS source_name, array_to_string(sent, ',') AS header,
    array_to_string([name FOR name IN expected IF name NOT IN sent], ',') AS missing_columns,
    array_to_string([name FOR name IN sent IF name NOT IN expected], ',') AS unexpected_columns,
    [name FOR name IN sent IF name IN expected] <> [name FOR name IN expected IF name IN sent] AS is_reordered,
    count(*) AS file_count, min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM headers
JOIN declared USING (folder)
GROUP BY folder, sent, expected
