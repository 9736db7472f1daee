-- Every line of every visible file. A final line end adds no line.
SELECT folder, file_path, modified_at, unnest(lines) AS line, generate_subscripts(lines, 1) AS number
FROM (
    SELECT *, regexp_split_to_array(regexp_replace(file_content, '(\r\n|\r|\n)$', ''), '\r\n|\r|\n') AS lines
    FROM visible_files
)
