WITH changes AS (
    SELECT *, [first_name, last_name, email, phone, city, state, country] AS profile
    FROM silver_customers
    QUALIFY 1 = row_number() OVER (PARTITION BY customer_id, cdc_lsn ORDER BY source_file_name DESC)
), turns AS (
    SELECT *
    FROM changes
    WINDOW history AS (PARTITION BY customer_id ORDER BY cdc_lsn NULLS FIRST)
    QUALIFY is_deleted OR lag(is_deleted, 1, true) OVER history OR profile IS DISTINCT FROM lag(profile) OVER history
)
SELECT sha256(customer_id || ':' || cdc_lsn) AS customer_sk, customer_id, cdc_lsn AS version_lsn,
    first_name, last_name, email, phone, city, state, country, cdc_event_timestamp AS valid_from,
    lead(cdc_event_timestamp) OVER (PARTITION BY customer_id ORDER BY cdc_lsn NULLS FIRST) AS valid_to,
    lead(false, 1, true) OVER (PARTITION BY customer_id ORDER BY cdc_lsn NULLS FIRST) AS is_current
FROM turns
QUALIFY NOT is_deleted
