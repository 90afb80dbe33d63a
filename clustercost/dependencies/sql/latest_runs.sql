SELECT *, coalesce(exit_status <> 0, false) AS failed, greatest(walltime_secs, 0) AS secs,
       coalesce(num_cores * walltime_secs, 0) AS core_secs
FROM job_history
WHERE source_job_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cluster_name, source_job_id ORDER BY end_time DESC NULLS LAST, id DESC) = 1
