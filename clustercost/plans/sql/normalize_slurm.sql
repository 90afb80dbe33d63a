WITH entries AS (
    SELECT *, regexp_extract(elapsed, '^(?:(\d+)-)?(\d\d):(\d\d):(\d\d)$', ['d', 'h', 'm', 's']) AS clock
    FROM slurm_sacct
)
SELECT line_id, cluster_name, jobid AS source_job_id, split_part(job_state, ' ', 1) AS job_status,
       user_name, partition_name AS queue,
       coalesce(elapsedraw, try_cast('0' || clock.d AS BIGINT) * 86400 + try_cast(clock.h AS INT) * 3600
                            + try_cast(clock.m AS INT) * 60 + try_cast(clock.s AS INT)) AS walltime_secs,
       (sign(walltime_secs) * ((abs(walltime_secs)::HUGEINT * 5 + 9) // 18) / 1000)::FLOAT AS walltime_hrs,
       try_cast(ncpus AS INT) AS num_cpus, ncpus AS num_cores,
       1 AS node_ct, 0 AS num_gpus, 1::BIGINT AS mem_gb,
       year(export_date)::INT AS log_year, month(export_date)::INT AS log_month,
       day(export_date)::INT AS log_day
FROM entries
WHERE jobid <> 'JobID' AND NOT contains(jobid, '.') AND job_state IS NOT NULL
  AND job_status NOT IN ('PENDING', 'RUNNING', 'SUSPENDED', 'REQUEUED', 'RESIZING')
