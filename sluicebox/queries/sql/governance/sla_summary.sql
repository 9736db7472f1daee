SELECT job_layer, sla_status, count(*) AS run_count,
    round(sum(epoch_us(end_time) - epoch_us(start_time)) / (count(*) * 600000)) / 100 AS avg_actual_duration_minutes,
    max(actual_duration_minutes) AS max_actual_duration_minutes
FROM sla_monitoring
GROUP BY ALL
