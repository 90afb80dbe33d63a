SELECT * EXCLUDE (usd, is_eligible, is_standard) FROM {{product_documents}}
