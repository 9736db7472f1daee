-- Every JSON record, with a map of its members that are 64-bit integers.
SELECT *,
    map(json_keys(record), [
        TRY_CAST(regexp_extract(json_extract(record, '/' || name)::VARCHAR, '^-?\d+$') AS BIGINT)
        FOR name IN json_keys(record)
    ]) AS integers
FROM (
    SELECT folder, file_path, modified_at, unnest(records) AS record, generate_subscripts(records, 1) AS place
    FROM json_documents
)
