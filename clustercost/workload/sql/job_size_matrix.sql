SELECT coalesce(width, 'all') AS width_class, coalesce(length, 'all') AS length_class,
       coalesce(gpu, 'all') AS gpu_class, count(*) AS jobs, count(DISTINCT user_name) AS users,
       coalesce(sum(num_cores * walltime_secs), 0)::BIGINT AS core_secs
FROM (
    SELECT *,
           CASE WHEN num_cores IS NULL THEN 'unknown' WHEN num_cores > 128 THEN 'large'
                WHEN num_cores > 16 THEN 'medium' WHEN num_cores > 1 THEN 'small' ELSE 'serial' END AS width,
           CASE WHEN walltime_secs IS NULL THEN 'unknown' WHEN walltime_secs >= 86400 THEN 'days'
                WHEN walltime_secs >= 3600 THEN 'hours' ELSE 'minutes' END AS length,
           CASE WHEN num_gpus IS NULL THEN 'unknown' WHEN num_gpus > 0 THEN 'gpu' ELSE 'cpu' END AS gpu
    FROM job_history
)
GROUP BY CUBE (width, length, gpu)
HAVING jobs > 0
