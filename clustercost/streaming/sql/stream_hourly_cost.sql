SELECT job.cluster_name, date_trunc('hour', make_timestamp(job.end_time * 1000000)) AS hour_start,
       count(*) AS jobs, count(*) - count(instancetype) AS unmatched_jobs,
       coalesce(sum(cost), 0)::DOUBLE AS total_cost
FROM job_history job LEFT JOIN {{matched_jobs}} USING (id)
WHERE job.end_time IS NOT NULL
GROUP BY ALL
