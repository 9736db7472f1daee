SELECT * REPLACE (
        CASE
            WHEN regexp_full_match(is_active, '(?i)[\s\v]*(true|t|yes|y|1)[\s\v]*') THEN true
            WHEN regexp_full_match(is_active, '(?i)[\s\v]*(false|f|no|n|0)[\s\v]*') THEN false
        END AS is_active
    ),
    MAP {
        'vendor_id:not_null': vendor_id IS NOT NULL,
        'vendor_name:not_null': vendor_name IS NOT NULL,
        'vendor_contact_email:not_null': vendor_contact_email IS NOT NULL,
        'vendor_contact_email:regex':
            regexp_full_match(vendor_contact_email, '[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Za-z]{2,}')
    } AS shipped
FROM vendor_master
