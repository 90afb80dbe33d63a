SELECT cluster_name, source_job_id, id, user_name, exit_status, start_time, end_time, walltime_secs,
       count(*) OVER (PARTITION BY cluster_name, source_job_id) AS records_seen
FROM job_history
WHERE source_job_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY cluster_name, source_job_id ORDER BY end_time DESC NULLS LAST, id DESC) = 1
