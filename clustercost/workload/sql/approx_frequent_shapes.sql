SELECT node_ct, num_cpus, num_gpus, mem_gb, count(*) AS jobs, (sum(count(*)) OVER ())::BIGINT AS total_jobs
FROM job_history
WHERE node_ct IS NOT NULL AND num_cpus IS NOT NULL AND num_gpus IS NOT NULL AND mem_gb IS NOT NULL
GROUP BY node_ct, num_cpus, num_gpus, mem_gb
QUALIFY jobs * 200 >= total_jobs
