SELECT 'o_raw' AS table_name, 'csv' AS file_format, false AS is_partitioned, count(*) AS row_count
FROM torque_log
UNION ALL SELECT 'o_pricing', 'csv', false, count(*) FROM offers WHERE region_code = 'arden-1'
UNION ALL SELECT 'p_hpc', 'parquet', true, count(*) FROM job_history
UNION ALL SELECT 'p_estimate', 'parquet', false, count(*) FROM {{matched_jobs}}
