WITH entries AS (
    SELECT *, ncpus * elapsedraw AS cpu_secs, regexp_full_match(jobid, '[^.]*\.\d+') AS numbered
    FROM slurm_sacct WHERE jobid <> 'JobID'
    QUALIFY row_number() OVER (PARTITION BY cluster_name, jobid ORDER BY export_date DESC, line_id DESC) = 1
)
SELECT job.cluster_name, job.jobid, count(step.jobid) AS steps, count(*) FILTER (step.numbered) AS numbered_steps,
       count(*) FILTER (step.job_state <> 'COMPLETED') AS unsuccessful_steps, job.cpu_secs AS allocated_cpu_secs,
       coalesce(sum(step.cpu_secs) FILTER (step.numbered), 0)::BIGINT AS step_cpu_secs
FROM entries job
LEFT JOIN (SELECT * FROM entries WHERE contains(jobid, '.')) step
    ON step.cluster_name = job.cluster_name AND split_part(step.jobid, '.', 1) = job.jobid
WHERE NOT contains(job.jobid, '.')
GROUP BY ALL
