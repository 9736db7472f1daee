WITH shipments AS (
    SELECT record ->> 'carrier' AS carrier, (record ->> 'shipment_status') = 'DELIVERED' AS is_delivered,
        TRY_CAST(regexp_extract(record ->> 'shipped_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS shipped,
        TRY_CAST(regexp_extract(record ->> 'delivered_date', '^\d{4}-\d\d-\d\d$') AS DATE) AS delivered,
        CASE WHEN is_delivered AND delivered >= shipped THEN delivered - shipped END AS days
    FROM latest_records
    WHERE folder = 'shipments_api'
)
SELECT carrier, date_trunc('month', shipped)::DATE AS ship_month, count(*) AS shipment_count,
    count(*) FILTER (is_delivered) AS delivered_count, avg(days) AS avg_days,
    list(days ORDER BY days)[(9 * count(days) + 9) // 10]::INTEGER AS p90_days
FROM shipments
GROUP BY ALL
