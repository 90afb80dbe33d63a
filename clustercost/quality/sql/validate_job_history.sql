WITH verdicts AS (
    SELECT cluster_name, id,
           node_ct IS NULL OR num_cpus IS NULL OR num_gpus IS NULL OR mem_gb IS NULL AS missing_needs,
           queued_time IS NULL OR start_time IS NULL OR end_time IS NULL OR walltime_secs IS NULL
               AS missing_times,
           start_time < queued_time AS start_before_queue,
           end_time < start_time AS end_before_start,
           abs(walltime_secs - (end_time::HUGEINT - start_time)) > 60 AS walltime_mismatch,
           cpu_time > num_cores::HUGEINT * walltime_secs AS cpu_over_capacity,
           EXISTS (
               SELECT 1 FROM job_history other
               WHERE other.cluster_name = job.cluster_name AND other.id < job.id
                 AND other.source_job_id = job.source_job_id AND other.end_time = job.end_time
           ) AS repeated_record
    FROM job_history job
)
SELECT cluster_name, rule_name, count(*) AS checked_rows, count(*) FILTER (violated) AS violations,
       min(id) FILTER (violated) AS first_id, violations * 100 <= checked_rows AS passed
FROM verdicts UNPIVOT INCLUDE NULLS (violated FOR rule_name IN (COLUMNS(* EXCLUDE (cluster_name, id))))
GROUP BY cluster_name, rule_name
