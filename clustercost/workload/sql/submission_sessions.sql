WITH paused AS (
    SELECT *, queued_time - lag(queued_time) OVER (
                  PARTITION BY cluster_name, user_name ORDER BY queued_time) AS pause
    FROM job_history WHERE user_name IS NOT NULL AND queued_time > 0
)
SELECT cluster_name, user_name, session_no, min(queued_time) AS first_queued, max(queued_time) AS last_queued,
       count(*) AS jobs, count(DISTINCT job_name) AS job_names,
       coalesce(sum(num_cores * walltime_secs), 0)::BIGINT AS core_secs
FROM (
    SELECT *, sum(if(pause <= 1800, 0, 1)) OVER (
                  PARTITION BY cluster_name, user_name ORDER BY queued_time)::INT AS session_no
    FROM paused
)
GROUP BY ALL
