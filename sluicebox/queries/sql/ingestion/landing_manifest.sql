SELECT file_path, folder AS source_folder, split_part(file_path, '/', -1) AS file_name,
    strlen(file_content) AS size_bytes, date_trunc('second', modified_at) AS modified_at,
    'raw/' || replace(file_path, '\', '/') AS target_path
FROM visible_files
