SELECT row_number() OVER (ORDER BY ingestion_timestamp DESC, source_file_name DESC) AS position,
    order_item_id, order_id, product_id, quantity, unit_price, item_total, discount_amount,
    source_file_name, ingestion_timestamp
FROM typed_order_items
ANTI JOIN silver_order_items USING (source_file_name)
