SELECT table_name, count(*) AS quarantine_count
FROM quarantine_reasons
GROUP BY table_name
