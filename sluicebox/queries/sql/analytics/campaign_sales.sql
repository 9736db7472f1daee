WITH campaigns AS (
    SELECT record_id AS campaign_id, record ->> '$.target_segment.city' AS target_city, integers['budget'] AS budget,
        TRY_CAST(regexp_extract(record ->> 'start_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS first_day,
        TRY_CAST(regexp_extract(record ->> 'end_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS last_day
    FROM latest_records
    WHERE folder = 'marketing_campaigns'
)
SELECT campaign_id, target_city, budget, count(order_id) AS order_count, coalesce(sum(total_amount), 0) AS revenue,
    CASE WHEN budget > 0 THEN revenue::DOUBLE / budget END AS revenue_per_budget
FROM campaigns
LEFT JOIN live_orders ON lower(trim(city, ' ')) = lower(trim(target_city, ' ')) AND order_day BETWEEN first_day AND last_day
GROUP BY campaign_id, target_city, budget
