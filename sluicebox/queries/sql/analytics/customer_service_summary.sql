WITH contacts AS (
    SELECT integers['customer_id'] AS customer_id, folder = 'support_tickets_api' AS is_ticket,
        record ->> 'status' AS status, integers['rating'] AS rating
    FROM latest_records
    WHERE folder IN ('support_tickets_api', 'customer_feedback')
)
SELECT customer_id, count(*) FILTER (is_ticket) AS ticket_count,
    count(*) FILTER (is_ticket AND status IS DISTINCT FROM 'RESOLVED') AS unresolved_count,
    count(*) FILTER (NOT is_ticket) AS feedback_count,
    avg(rating) FILTER (NOT is_ticket AND rating BETWEEN 1 AND 5) AS avg_rating,
    coalesce(spend, 0) AS total_spend
FROM contacts
LEFT JOIN (SELECT customer_id, sum(total_amount) AS spend FROM live_orders GROUP BY ALL) USING (customer_id)
WHERE customer_id IS NOT NULL
GROUP BY ALL
