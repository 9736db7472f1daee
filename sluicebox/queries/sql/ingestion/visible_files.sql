SELECT *, CASE WHEN contains(file_path, '/') THEN split_part(file_path, '/', 1) END AS folder
FROM raw_files
WHERE file_content <> '' AND NOT regexp_matches(file_path, '(^|/)[_.]')
