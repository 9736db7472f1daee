SELECT *
FROM silver_product_catalog
QUALIFY 1 = row_number() OVER (
    PARTITION BY product_id
    ORDER BY ingestion_timestamp DESC, source_file_name DESC, product_name DESC, category DESC, brand DESC,
        vendor_id DESC, mrp DESC, selling_price DESC, is_active DESC
)
