-- The exec_host entries of every distinct end record with run times.
SELECT line_id, cluster_name, start_time, end_time, unnest(string_split(exec_host, '+')) AS entry
FROM (
    SELECT * FROM {{torque_jobs}}
    WHERE 0 < start_time AND start_time < end_time
    QUALIFY line_id = min(line_id) OVER (PARTITION BY cluster_name, col0, source_job_id, col3)
)
