SELECT line_id, cluster_name, source_job_id, user_name, queue, log_year, log_month, log_day,
       node_ct, num_cpus, num_gpus, mem_gb, walltime_hrs,
       instancetype, vcpu, memory, gpu, ondemandprice, spotprice, discount,
       round(walltime_hrs::DOUBLE::DECIMAL(20, 3) * node_ct * spotprice::DECIMAL(14, 5), 2)
           ::DOUBLE::FLOAT AS job_cost
FROM {{torque_jobs}}
JOIN {{build_pricing}} ON vcpu >= num_cpus AND memory >= mem_gb
                      AND (num_gpus = 0 OR (num_gpus > 0 AND instancetype LIKE 'p%'))
WHERE region_code = 'arden-1'
QUALIFY row_number() OVER (PARTITION BY line_id ORDER BY spotprice, instancetype, entry_id) = 1
