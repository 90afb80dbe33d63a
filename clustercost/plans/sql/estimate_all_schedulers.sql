SELECT scheduler, line_id, cluster_name, source_job_id, user_name,
       node_ct, num_cpus, num_gpus, mem_gb, walltime_hrs, instancetype, spotprice,
       round(walltime_hrs::DOUBLE::DECIMAL(20, 3) * node_ct * spotprice::DECIMAL(14, 5), 2)
           ::DOUBLE::FLOAT AS job_cost
FROM (
    SELECT * FROM {{parsed_jobs}}
    UNION ALL BY NAME
    SELECT 'slurm' AS scheduler, * FROM {{normalize_slurm}}
)
LEFT JOIN (SELECT * FROM offers WHERE region_code = 'arden-1' AND spotprice IS NOT NULL)
    ON vcpu >= num_cpus AND memory >= mem_gb
   AND (num_gpus = 0 OR (num_gpus > 0 AND instancetype LIKE 'p%'))
QUALIFY row_number() OVER (PARTITION BY scheduler, line_id ORDER BY spotprice, instancetype) = 1
