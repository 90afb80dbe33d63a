WITH tasks AS (
    SELECT *, regexp_replace(source_job_id, '\[\d+\]', '') AS array_id,
           regexp_extract(source_job_id, '\[(\d+)\]', 1)::INT AS task
    FROM job_history
    WHERE regexp_full_match(source_job_id, '\d+\[\d{1,9}\]\..+')
    QUALIFY row_number() OVER (
        PARTITION BY cluster_name, array_id, task ORDER BY end_time DESC NULLS LAST, id DESC) = 1
)
SELECT cluster_name, array_id, count(*) AS tasks, count(*) FILTER (exit_status <> 0) AS failed_tasks,
       max(task) - min(task) + 1 - count(*) AS missing_tasks,
       min(start_time) FILTER (start_time > 0) AS first_start, max(end_time) AS last_end,
       coalesce(sum(num_cores * walltime_secs), 0)::BIGINT AS core_secs,
       first(task ORDER BY walltime_secs DESC, task) FILTER (walltime_secs IS NOT NULL) AS slowest_index
FROM tasks
GROUP BY ALL
