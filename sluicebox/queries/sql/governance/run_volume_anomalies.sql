WITH runs AS (
    SELECT audit_id, job_name, records_read, median(records_read) OVER (PARTITION BY job_name) AS median_read
    FROM audit_runs
    WHERE status = 'SUCCESS' AND records_read IS NOT NULL
)
SELECT *, median(abs(records_read - median_read)) OVER job AS median_deviation,
    count(*) OVER job >= 5 AND abs(records_read - median_read) > 5 * median_deviation AS is_anomaly
FROM runs
WINDOW job AS (PARTITION BY job_name)
