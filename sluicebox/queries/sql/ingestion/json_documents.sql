-- Every visible file with its list of records, which is null unless all of them are objects.
SELECT folder, file_path, modified_at,
    CASE WHEN len([1 FOR item IN items IF json_type(item) IS DISTINCT FROM 'OBJECT']) = 0 THEN items END AS records
FROM (
    SELECT *, CASE json_type(document) WHEN 'OBJECT' THEN [document] WHEN 'ARRAY' THEN document -> '$[*]' END AS items
    FROM (SELECT *, TRY_CAST(file_content AS JSON) AS document FROM visible_files)
)
