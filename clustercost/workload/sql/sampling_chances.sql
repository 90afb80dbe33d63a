-- Each job's chance of being drawn into the weighted sample.
SELECT id, num_cores * walltime_secs AS core_secs,
       least(1, greatest(0.01, 0.05 * core_secs / avg(core_secs) OVER (PARTITION BY cluster_name)))
           AS chance
FROM job_history
WHERE num_cores > 0 AND walltime_secs > 0
