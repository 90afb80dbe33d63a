WITH timed AS (
    SELECT * FROM job_history
    WHERE queue IS NOT NULL AND 0 < queued_time AND queued_time <= start_time AND start_time <= end_time
),
met AS (
    SELECT job.id, job.cluster_name, job.queue, job.start_time - job.queued_time AS wait_secs,
           job.queued_time < other.start_time AS waiting, other.num_cores
    FROM timed job
    LEFT JOIN timed other
        ON other.cluster_name = job.cluster_name AND other.queue = job.queue AND other.id <> job.id
       AND other.queued_time <= job.queued_time AND job.queued_time < other.end_time
)
SELECT id, cluster_name, queue, wait_secs,
       count(*) FILTER (waiting) AS waiting_jobs,
       coalesce(sum(num_cores) FILTER (waiting), 0)::BIGINT AS waiting_cores,
       count(*) FILTER (NOT waiting) AS running_jobs,
       coalesce(sum(num_cores) FILTER (NOT waiting), 0)::BIGINT AS running_cores
FROM met
GROUP BY ALL
