SELECT table_name, timezone('UTC', ingestion_timestamp)::DATE AS load_date, count(*) AS event_count,
    count(*) FILTER (op = 'd') AS delete_count,
    count(*) FILTER (id IS NULL) AS keyless_count,
    count(id) FILTER (copy > 1) AS replay_count,
    count(id) FILTER (copy = 1 AND highest_so_far > lsn) AS out_of_order_count,
    count(*) FILTER (epoch_us(ingestion_timestamp) - ts_ms * 1000 > 48 * 3600e6) AS late_count
FROM (
    SELECT *,
        row_number() OVER (PARTITION BY table_name, id, lsn ORDER BY ingestion_timestamp, source_file_name) AS copy,
        max(lsn) OVER (PARTITION BY table_name, id ORDER BY ingestion_timestamp, source_file_name) AS highest_so_far
    FROM change_events
)
GROUP BY ALL
