WITH once AS (
    SELECT * FROM job_history
    WHERE user_name IS NOT NULL AND job_name IS NOT NULL AND exit_status IS NOT NULL AND end_time IS NOT NULL
    QUALIFY id = min(id) OVER (PARTITION BY cluster_name, source_job_id, end_time)
),
numbered AS (
    SELECT *, count(*) FILTER (exit_status = 0) OVER program AS successes, lead(id) OVER program AS next_id
    FROM once
    WINDOW program AS (PARTITION BY cluster_name, user_name, job_name ORDER BY end_time, id)
)
SELECT first(id ORDER BY end_time, id) AS first_id, cluster_name, user_name, job_name, count(*) AS failures,
       min(end_time) AS first_end, max(end_time) AS last_end,
       coalesce(sum(num_cores * walltime_secs), 0)::BIGINT AS lost_core_secs,
       last(next_id ORDER BY end_time, id) AS recovered_id
FROM numbered
WHERE exit_status <> 0
GROUP BY cluster_name, user_name, job_name, successes
HAVING failures >= 2
