-- The rows of the lag percentiles, without the estimates.
SELECT table_name, unnest([50, 90, 95, 99]) AS percentile, count(*) AS event_count
FROM change_events
GROUP BY table_name
