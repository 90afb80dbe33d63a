WITH paused AS (
    SELECT *, end_time - lag(end_time) OVER (PARTITION BY cluster_name ORDER BY end_time) AS pause
    FROM job_history WHERE exit_status <> 0 AND end_time > 0
)
SELECT cluster_name, min(end_time) AS first_end, max(end_time) AS last_end, count(*) AS failures,
       coalesce(sum(num_cores * walltime_secs), 0)::BIGINT AS lost_core_secs
FROM (
    SELECT *, count(*) FILTER (pause > 1800) OVER (PARTITION BY cluster_name ORDER BY end_time) AS burst
    FROM paused
)
GROUP BY cluster_name, burst
HAVING failures >= 3
