SELECT *, rank() OVER (PARTITION BY cluster_name ORDER BY idle_secs DESC)::INT AS idle_rank
FROM (
    SELECT cluster_name, user_name, count(*) AS jobs, sum(reserved)::BIGINT AS reserved_secs,
           sum(cpu_time)::BIGINT AS used_secs, used_secs / reserved_secs AS efficiency,
           sum(greatest(reserved - cpu_time, 0))::BIGINT AS idle_secs,
           count(*) FILTER (cpu_time * 4 < reserved) AS poor_jobs
    FROM (SELECT *, num_cores * walltime_secs AS reserved FROM job_history)
    WHERE num_cores > 0 AND walltime_secs > 0 AND cpu_time >= 0
    GROUP BY cluster_name, user_name
)
