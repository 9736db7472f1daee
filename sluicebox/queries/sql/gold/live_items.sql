SELECT *, timezone('UTC', created_at)::DATE AS item_day
FROM gold_fact_order_items
WHERE is_current AND NOT is_deleted
