SELECT entry_id, CASE
    WHEN is_eligible IS NULL THEN 'unreadable'
    WHEN region_code IS NULL THEN 'unknown_location'
    WHEN NOT is_eligible THEN 'not_eligible'
    WHEN NOT is_standard THEN 'exotic'
    WHEN vcpu IS NULL OR memory IS NULL THEN 'no_specs'
    WHEN ondemandprice IS NULL THEN 'no_price'
    END AS reason
FROM price_list
LEFT JOIN {{product_documents}} product USING (entry_id)
LEFT JOIN cloud_regions region ON lower(product.location_name) = lower(region.location_name)
WHERE reason IS NOT NULL
