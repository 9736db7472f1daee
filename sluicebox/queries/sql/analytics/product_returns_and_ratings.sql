WITH sold AS (
    SELECT product_id, count(DISTINCT order_id) AS order_count FROM live_items GROUP BY ALL
), opinions AS (
    SELECT integers['product_id'] AS product_id,
        folder = 'return_requests' AND (record ->> 'return_status') = 'APPROVED' AS is_return,
        TRY_CAST(TRY_CAST((record -> 'refund_amount')::VARCHAR AS DOUBLE)::VARCHAR AS DECIMAL(38, 2)) AS refund,
        CASE WHEN folder = 'product_reviews_api' AND integers['rating'] BETWEEN 1 AND 5 THEN integers['rating'] END AS rating
    FROM latest_records
)
SELECT product_id, order_count, count(*) FILTER (is_return) AS return_count,
    coalesce(sum(refund) FILTER (is_return), 0) AS refunded_amount, return_count / order_count AS return_rate,
    count(rating) AS review_count, avg(rating) AS avg_rating
FROM sold
LEFT JOIN opinions USING (product_id)
GROUP BY product_id, order_count
