WITH centred AS (
    SELECT id, user_name, job_name, walltime_secs, median(walltime_secs) OVER program AS median_secs
    FROM job_history
    WHERE exit_status = 0 AND walltime_secs > 0 AND user_name IS NOT NULL AND job_name IS NOT NULL
    WINDOW program AS (PARTITION BY user_name, job_name)
    QUALIFY count(*) OVER program >= 10
)
SELECT *, (walltime_secs - median_secs) / mad_secs AS score
FROM (
    SELECT *, median(abs(walltime_secs - median_secs)) OVER (PARTITION BY user_name, job_name) AS mad_secs
    FROM centred
)
WHERE mad_secs > 0 AND abs(score) > 5
