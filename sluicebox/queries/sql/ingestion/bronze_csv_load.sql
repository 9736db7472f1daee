SELECT fields['product_id'] AS product_id, fields['product_name'] AS product_name,
    fields['category'] AS category, fields['brand'] AS brand, fields['vendor_id'] AS vendor_id,
    fields['mrp'] AS mrp, fields['selling_price'] AS selling_price, fields['is_active'] AS is_active,
    nullif(to_json(map_from_entries([
        entry FOR entry IN map_entries(fields) IF entry.key NOT IN (
            'product_id', 'product_name', 'category', 'brand', 'vendor_id', 'mrp', 'selling_price', 'is_active'
        )
    ]))::VARCHAR, '{}') AS rescued_data,
    file_path AS source_file_name
FROM csv_rows
WHERE folder = 'product_catalog'
