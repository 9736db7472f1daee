-- `shipped` maps each shipped rule to its result on the row, which is null where it is undecided.
SELECT image.customer_id, image.first_name, image.last_name, image.email, image.phone, image.city,
    image.state, image.country, make_timestamptz(image.created_at) AS created_at,
    make_timestamptz(image.updated_at) AS updated_at, op AS cdc_operation, lsn AS cdc_lsn,
    make_timestamptz(ts_ms * 1000) AS cdc_event_timestamp, coalesce(op = 'd', false) AS is_deleted,
    source_file_name, ingestion_timestamp,
    MAP {
        'customer_id:not_null': image.customer_id IS NOT NULL,
        'first_name:not_null': is_deleted OR image.first_name IS NOT NULL,
        'last_name:not_null': is_deleted OR image.last_name IS NOT NULL,
        'email:not_null': is_deleted OR image.email IS NOT NULL,
        'email:regex': is_deleted OR regexp_full_match(image.email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
    } AS shipped
FROM (SELECT *, if(op = 'd', before, after) AS image FROM cdc_customers)
