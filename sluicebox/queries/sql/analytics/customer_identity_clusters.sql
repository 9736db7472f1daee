WITH RECURSIVE contacts AS (
    SELECT DISTINCT customer_id, unnest([lower(email), nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '')]) AS contact
    FROM silver_customers
    WHERE NOT is_deleted
), spokes AS (
    SELECT customer_id AS a, min(customer_id) OVER (PARTITION BY contact) AS b FROM contacts WHERE contact IS NOT NULL
), clusters(customer_id, cluster_id) USING KEY (customer_id) AS (
    SELECT DISTINCT customer_id, customer_id FROM contacts
    UNION ALL
    SELECT b, min(clusters.cluster_id)
    FROM clusters
    JOIN (SELECT a, b FROM spokes UNION SELECT b, a FROM spokes) ON a = clusters.customer_id
    JOIN recurring.clusters AS known ON known.customer_id = b AND clusters.cluster_id < known.cluster_id
    GROUP BY b
)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM clusters
