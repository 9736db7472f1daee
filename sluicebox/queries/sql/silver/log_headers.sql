-- Every log line with its time and level. In `spaced`, one space precedes every word.
SELECT *,
    timezone('UTC', try_strptime(
        regexp_extract(raw_line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d'), '%Y-%m-%d %H:%M:%S'
    )) AS event_time,
    regexp_extract(raw_line, '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d[\s\v]+(\w+)', 1) AS log_level,
    ' ' || regexp_replace(raw_line, '[\s\v]', ' ', 'g') AS spaced
FROM log_lines
