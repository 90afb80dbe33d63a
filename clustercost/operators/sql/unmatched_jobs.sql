SELECT id, cluster_name, num_cpus, mem_gb, num_gpus, walltime_secs, CASE
    WHEN num_cpus IS NULL OR mem_gb IS NULL OR num_gpus IS NULL OR num_gpus < 0 THEN 'unknown_needs'
    WHEN count(*) FILTER (vcpu >= num_cpus) = 0 THEN 'too_many_cpus'
    WHEN count(*) FILTER (memory >= mem_gb) = 0 THEN 'too_much_memory'
    WHEN count(*) FILTER (vcpu >= num_cpus AND memory >= mem_gb) = 0 THEN 'no_single_offer'
    END AS reason
FROM job_history
LEFT JOIN (SELECT * FROM offers WHERE region_code = 'arden-1' AND spotprice IS NOT NULL)
    ON num_gpus = 0 OR instancetype LIKE 'p%'
GROUP BY id, cluster_name, num_cpus, mem_gb, num_gpus, walltime_secs
HAVING reason IS NOT NULL
