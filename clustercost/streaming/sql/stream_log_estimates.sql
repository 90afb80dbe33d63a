SELECT cluster_name, col0, source_job_id, node_ct, num_cpus, num_gpus, mem_gb, walltime_hrs,
       instancetype, spotprice, job_cost
FROM {{estimate_all_schedulers}}
JOIN (
    SELECT min(line_id) AS line_id, col0 FROM torque_log WHERE col1 = 'E' GROUP BY cluster_name, col0, col2, col3
) USING (line_id)
WHERE scheduler = 'torque' AND instancetype IS NOT NULL
