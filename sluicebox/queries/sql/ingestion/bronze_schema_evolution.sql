WITH RECURSIVE nodes AS (
    SELECT folder, file_path, modified_at, place, NULL::VARCHAR AS field_path, record AS node
    FROM json_records
    JOIN source_registry_refresh ON source_name = folder AND file_format = 'json'
    UNION ALL
    SELECT folder, file_path, modified_at, place, concat_ws('.', field_path, child.key), child.value
    FROM nodes, json_each(node) AS child
    WHERE json_type(node) IN ('OBJECT', 'ARRAY')
)
SELECT folder AS source_system, file_path AS source_file_name, (place - 1)::INTEGER AS record_position, field_path,
    CASE WHEN is_number THEN spelled::DOUBLE END AS number_value, CASE WHEN NOT is_number THEN spelled END AS text_value,
    CASE
        WHEN modified_at < TIMESTAMPTZ '2026-02-01 00:00:00+00' THEN 1
        WHEN modified_at < TIMESTAMPTZ '2026-04-01 00:00:00+00' THEN 2
        ELSE 3
    END AS load_run
FROM (
    SELECT *, node ->> '$' AS spelled, regexp_full_match(spelled, '-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?') AS is_number
    FROM nodes
    WHERE json_type(node) NOT IN ('OBJECT', 'ARRAY', 'NULL')
)
