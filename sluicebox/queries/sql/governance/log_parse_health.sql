SELECT source_system AS table_name, timezone('UTC', ingestion_timestamp)::DATE AS load_date, count(*) AS line_count,
    count(*) FILTER (trim(raw_line, ' ') = '') AS blank_count,
    count(*) - count(event_time) AS untimed_count,
    count(*) FILTER (NOT regexp_matches(spaced, ' event=[^ ]')) AS eventless_count,
    count(*) FILTER (epoch_us(ingestion_timestamp) - epoch_us(event_time) > 48 * 3600e6) AS late_count,
    count(*) FILTER (upper(log_level) = 'ERROR') AS error_count
FROM log_headers
WHERE source_system IN ('clickstream_logs', 'app_events_logs', 'payment_gateway_logs')
GROUP BY ALL
