SELECT audit_id, job_name, job_layer,
    CASE job_layer WHEN 'bronze' THEN 15 WHEN 'silver' THEN 20 ELSE 30 END::DOUBLE AS expected_duration_minutes,
    (epoch_us(end_time) - epoch_us(start_time)) / 6e7 AS actual_duration_minutes,
    if(actual_duration_minutes <= expected_duration_minutes, 'MET', 'BREACHED') AS sla_status,
    start_time, end_time
FROM audit_runs
WHERE status = 'SUCCESS' AND start_time IS NOT NULL AND end_time IS NOT NULL
