WITH sales AS (
    SELECT ['vendor', 'category', NULL, 'total'][grouping(category, vendor_id) + 1] AS level, category, vendor_id,
        count(DISTINCT order_id) AS order_count, sum(quantity)::BIGINT AS units,
        sum(gross_amount - discount_amount) AS net_revenue
    FROM live_items
    LEFT JOIN gold_dim_product_scd1 USING (product_id)
    GROUP BY ROLLUP (category, vendor_id)
    HAVING count(*) > 0
)
SELECT *, net_revenue::DOUBLE / nullif(sum(net_revenue) OVER siblings, 0) AS revenue_share,
    rank() OVER (siblings ORDER BY net_revenue DESC) AS revenue_rank
FROM sales
WINDOW siblings AS (PARTITION BY level, if(level = 'vendor', category, NULL))
