SELECT cluster_name, jobid, job_state, user_name, ncpus, elapsedraw,
       min(export_date) OVER job AS first_export, export_date AS last_export,
       count(DISTINCT export_date) OVER job AS exports,
       job_state IS NOT NULL
           AND split_part(job_state, ' ', 1) NOT IN ('PENDING', 'RUNNING', 'SUSPENDED', 'REQUEUED', 'RESIZING')
           AS finished
FROM slurm_sacct
WHERE jobid <> 'JobID' AND NOT contains(jobid, '.')
WINDOW job AS (PARTITION BY cluster_name, jobid)
QUALIFY row_number() OVER (job ORDER BY export_date DESC, line_id DESC) = 1
