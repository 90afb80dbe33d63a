WITH resized AS (
    SELECT id, num_gpus, instance_hours, instancetype AS first_type, cost AS first_cost,
           least(num_cpus, (cpu_time - 1) // (walltime_secs::HUGEINT * node_ct) + 1)::INT AS used_cpus,
           ceil(mem_gb / node_ct)::BIGINT AS node_mem_gb
    FROM {{matched_jobs}}
    WHERE node_ct > 0 AND num_cpus > 0 AND walltime_secs > 0 AND cpu_time > 0
),
rematched AS (
    SELECT *, round(spotprice::DECIMAL(14, 5) * instance_hours, 2) AS second_cost
    FROM resized
    JOIN offers ON vcpu >= used_cpus AND memory >= node_mem_gb AND (num_gpus = 0 OR instancetype LIKE 'p%')
    WHERE region_code = 'arden-1' AND spotprice IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY spotprice, instancetype, offer_id) = 1
)
SELECT id, used_cpus, node_mem_gb, first_type AS instancetype, first_cost::DOUBLE AS job_cost,
       rematched.instancetype AS rightsized_type, second_cost::DOUBLE AS rightsized_cost,
       (first_cost - second_cost)::DOUBLE AS saving
FROM rematched
WHERE second_cost < first_cost
