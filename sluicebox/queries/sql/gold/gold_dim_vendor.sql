SELECT *
FROM silver_vendor_master
QUALIFY 1 = row_number() OVER (
    PARTITION BY vendor_id
    ORDER BY ingestion_timestamp DESC, source_file_name DESC, vendor_name DESC, vendor_city DESC,
        vendor_state DESC, vendor_contact_email DESC, is_active DESC
)
