-- The exact counts that the sketches estimate.
SELECT cluster_name, date_trunc('month', make_timestamp(end_time * 1000000))::DATE AS month_start,
       count(*) AS jobs, count(DISTINCT user_name) AS users,
       count(DISTINCT (user_name, job_name))
           FILTER (user_name IS NOT NULL AND job_name IS NOT NULL) AS programs
FROM job_history
WHERE end_time IS NOT NULL
GROUP BY CUBE (cluster_name, month_start)
