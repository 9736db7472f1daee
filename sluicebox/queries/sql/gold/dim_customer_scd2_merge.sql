-- A full rebuild over the stored changes and the messages together.
WITH batch AS (
    SELECT unnest(json_transform(image, '{"customer_id": "BIGINT", "first_name": "VARCHAR", "last_name": "VARCHAR",
            "email": "VARCHAR", "phone": "VARCHAR", "city": "VARCHAR", "state": "VARCHAR", "country": "VARCHAR"}')),
        lsn AS cdc_lsn, make_timestamptz(ts_ms * 1000) AS cdc_event_timestamp,
        coalesce(op = 'd', false) AS is_deleted, topic_partition, message_offset
    FROM message_envelopes
    WHERE source_name = 'customers' AND lsn IS NOT NULL AND ts_ms IS NOT NULL
), changes AS (
    SELECT *, [first_name, last_name, email, phone, city, state, country] AS profile
    FROM (
        SELECT * FROM silver_customers
        UNION ALL BY NAME
        SELECT * FROM batch
        WHERE customer_id IS NOT NULL AND (is_deleted OR (
            first_name IS NOT NULL AND last_name IS NOT NULL
            AND regexp_full_match(email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
        ))
    )
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, cdc_lsn ORDER BY source_file_name DESC, topic_partition DESC, message_offset DESC
    )
), turns AS (
    SELECT *
    FROM changes
    WINDOW history AS (PARTITION BY customer_id ORDER BY cdc_lsn)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER history OR profile IS DISTINCT FROM lag(profile) OVER history
), merged AS (
    SELECT customer_id, cdc_lsn AS version_lsn, first_name, last_name, email, phone, city, state, country,
        cdc_event_timestamp AS valid_from,
        lead(cdc_event_timestamp) OVER (PARTITION BY customer_id ORDER BY cdc_lsn) AS valid_to,
        valid_to IS NULL AS is_current
    FROM turns
    QUALIFY NOT is_deleted
)
SELECT merged.*,
    CASE
        WHEN earlier.customer_sk IS NULL THEN 'inserted'
        WHEN merged.valid_to IS DISTINCT FROM earlier.valid_to THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM merged
LEFT JOIN gold_dim_customer_scd2 AS earlier USING (customer_id, version_lsn)
