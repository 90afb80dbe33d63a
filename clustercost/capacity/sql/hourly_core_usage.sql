WITH busy AS (
    SELECT cluster_name, hour, count(*) AS jobs, sum(num_cores * secs) AS used,
           sum(num_cores * secs) FILTER (num_gpus > 0) AS gpu_used
    FROM (
        SELECT *, least(end_time, (hour + 1) * 3600) - greatest(start_time, hour * 3600) AS secs
        FROM (
            SELECT *, unnest(generate_series(start_time // 3600, (end_time - 1) // 3600)) AS hour
            FROM job_history WHERE num_cores > 0 AND 0 < start_time AND start_time < end_time
        )
    )
    GROUP BY ALL
)
SELECT cluster_name, make_timestamp(hour * 3600000000) AS hour_start, coalesce(jobs, 0) AS running_jobs,
       coalesce(used, 0)::BIGINT AS core_secs, coalesce(gpu_used, 0)::BIGINT AS gpu_job_core_secs,
       core_secs / 3600 AS mean_cores
FROM (SELECT cluster_name, unnest(generate_series(min(hour), max(hour))) AS hour FROM busy GROUP BY 1)
LEFT JOIN busy USING (cluster_name, hour)
