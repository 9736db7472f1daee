SELECT job_layer, status, count(*) AS run_count, sum(records_read)::BIGINT AS total_records_read,
    sum(records_written)::BIGINT AS total_records_written, sum(records_failed)::BIGINT AS total_records_failed
FROM audit_runs
GROUP BY ALL
