SELECT folder AS source_name,
    CASE
        WHEN folder IN ('customers', 'orders', 'order_items', 'payments') THEN 'cdc'
        WHEN ends_with(folder, '_api') THEN 'api'
        ELSE 'file'
    END AS source_type,
    replace(regexp_extract(lower(min(file_path)), '\.(csv|json|log)$', 1), 'log', 'text') AS file_format,
    'raw/' || folder || '/' AS raw_path,
    'bronze.' || folder AS bronze_table,
    'raw/_checkpoints/bronze/' || folder || '/schema/' AS schema_path,
    'raw/_checkpoints/bronze/' || folder || '/checkpoint/' AS checkpoint_path,
    folder AS source_system,
    if(source_type = 'cdc', 'cdc', 'full_load') AS load_type,
    true AS enabled
FROM visible_files
WHERE folder <> 'config'
GROUP BY folder
HAVING file_format <> ''
