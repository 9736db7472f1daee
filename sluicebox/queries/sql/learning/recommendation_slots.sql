-- The positions that recommendations must fill: ten per customer, or as many as they have not bought.
SELECT customer_id,
    unnest(generate_series(
        1, least(10, (SELECT count(DISTINCT product_id) FROM customer_purchases WHERE is_training) - count(*))
    ))::INTEGER AS position
FROM customer_purchases
WHERE is_training
GROUP BY customer_id
