WITH checks AS (
    SELECT 'source_equals_target_plus_failed' AS validation_type, status,
        records_read - records_written - records_failed AS difference
    FROM audit_runs
    WHERE job_layer = 'silver'
    UNION ALL
    SELECT 'source_equals_target', status, records_read - records_written
    FROM audit_runs
    WHERE job_layer = 'gold' AND contains(target_table, '.fact_')
)
SELECT validation_type,
    CASE
        WHEN status IS DISTINCT FROM 'SUCCESS' OR difference IS NULL THEN 'FAILED'
        WHEN difference = 0 THEN 'PASS'
        ELSE 'FAIL'
    END AS validation_status,
    count(*) AS validation_count,
    (sum(abs(difference)) FILTER (status = 'SUCCESS'))::BIGINT AS total_abs_difference
FROM checks
GROUP BY ALL
