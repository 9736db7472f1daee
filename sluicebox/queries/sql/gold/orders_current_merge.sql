WITH batch AS (
    SELECT unnest(json_transform(image, '{"order_id": "BIGINT", "customer_id": "BIGINT", "order_status": "VARCHAR",
            "order_date": "BIGINT", "total_amount": "VARCHAR", "city": "VARCHAR", "state": "VARCHAR"}')),
        lsn AS cdc_lsn, coalesce(op = 'd', false) AS is_deleted, topic_partition, message_offset
    FROM message_envelopes
    WHERE source_name = 'orders' AND lsn IS NOT NULL
), candidates AS (
    SELECT order_id, customer_id, order_status, make_timestamptz(order_date) AS order_date,
        TRY_CAST(total_amount AS DECIMAL(10, 2)) AS amount, city, state, cdc_lsn, is_deleted
    FROM batch
    WHERE order_id IS NOT NULL AND (is_deleted OR (customer_id IS NOT NULL AND amount > 0))
    QUALIFY 1 = row_number() OVER (
        PARTITION BY order_id ORDER BY cdc_lsn DESC, topic_partition DESC, message_offset DESC
    )
), kept AS (
    SELECT order_id, customer_id, order_status, order_date, total_amount, city, state, cdc_lsn, is_deleted
    FROM gold_fact_orders
    WHERE is_current
), winners AS (
    SELECT candidates.*,
        CASE WHEN candidates.is_deleted THEN 'deleted' WHEN NOT kept.is_deleted THEN 'updated' ELSE 'inserted' END
    FROM candidates
    LEFT JOIN kept USING (order_id)
    WHERE kept.cdc_lsn IS NULL OR candidates.cdc_lsn > kept.cdc_lsn
)
SELECT *, 'unchanged' AS merge_action FROM kept ANTI JOIN winners USING (order_id)
UNION ALL
SELECT * FROM winners
