WITH erased AS (
    SELECT customer_id FROM silver_customers
    QUALIFY row_number() OVER (PARTITION BY customer_id ORDER BY cdc_lsn DESC, source_file_name DESC) = 1 AND is_deleted
), held AS (
    SELECT 'cdc_customers' AS table_name, if(op = 'd', before.customer_id, after.customer_id) AS customer_id,
        coalesce(op = 'd', false) AS stays,
        coalesce(before.first_name, before.last_name, before.email, before.phone,
            after.first_name, after.last_name, after.email, after.phone) AS contact
    FROM cdc_customers
    UNION ALL
    SELECT if(source_file_name IN (SELECT source_file_name FROM silver_customers), 'silver_customers', 'quarantine'),
        customer_id, is_deleted, coalesce(first_name, last_name, email, phone)
    FROM typed_customers
    UNION ALL
    SELECT 'gold_dim_customer_scd2', customer_id, false, coalesce(first_name, last_name, email, phone)
    FROM gold_dim_customer_scd2
    UNION ALL
    SELECT unnest(['clickstream_logs', 'silver_clickstream_logs']), user_id, false, NULL FROM silver_clickstream_logs
)
SELECT table_name, customer_id, is_erased, count(*) AS rows_before, count(*) FILTER (stays OR NOT is_erased) AS rows_after,
    count(contact) FILTER (NOT is_erased) AS contact_rows
FROM (SELECT *, coalesce(customer_id IN (SELECT customer_id FROM erased), false) AS is_erased FROM held)
GROUP BY ALL
