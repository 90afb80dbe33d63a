SELECT DISTINCT cluster_name, col2 AS source_job_id, col1 AS event, o_dt, strpos('QRSDAE', col1) AS precedence
FROM {{timed_lines}}
WHERE scheduler = 'torque' AND col2 <> '' AND col1 IN ('Q', 'S', 'R', 'E', 'D', 'A') AND o_dt IS NOT NULL
