SELECT event_time, log_level,
    TRY_CAST(regexp_extract(spaced, ' user_id=(\d+)', 1) AS BIGINT) AS user_id,
    regexp_extract(spaced, ' session_id=([^ ]+)', 1) AS session_id,
    regexp_extract(spaced, ' event=([^ ]+)', 1) AS event_name,
    TRY_CAST(regexp_extract(spaced, ' product_id=(\d+)', 1) AS BIGINT) AS product_id,
    regexp_extract(spaced, ' page=([^ ]+)', 1) AS page,
    regexp_extract(spaced, ' device=([^ ]+)', 1) AS device,
    raw_line, source_file_name, ingestion_timestamp
FROM log_headers
WHERE source_system = 'clickstream_logs'
