WITH RECURSIVE members AS (
    SELECT folder, file_path, place, modified_at, NULL::VARCHAR AS field_path, record AS content
    FROM json_records
    WHERE folder IS NOT NULL AND ends_with(lower(file_path), '.json')
    UNION ALL
    SELECT folder, file_path, place, modified_at, concat_ws('.', field_path, name), json_extract(content, '/' || name)
    FROM (SELECT *, unnest(json_keys(content)) AS name FROM members WHERE json_type(content) = 'OBJECT')
)
SELECT folder AS source_name, field_path,
    CASE
        WHEN json_type(content) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
        WHEN json_type(content) = 'VARCHAR' THEN 'string'
        ELSE lower(coalesce(json_type(content), 'null'))
    END AS json_type,
    count(DISTINCT (file_path, place)) AS record_count, min(modified_at) AS first_seen, max(modified_at) AS last_seen
FROM members
WHERE field_path IS NOT NULL
GROUP BY ALL
