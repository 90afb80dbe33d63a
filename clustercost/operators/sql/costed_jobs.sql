SELECT * FROM {{matched_jobs}} WHERE cost IS NOT NULL
