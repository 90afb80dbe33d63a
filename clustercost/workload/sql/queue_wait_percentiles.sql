SELECT cluster_name, queue, len(waits) AS jobs, waits[(50 * jobs + 99) // 100] AS p50_secs,
       waits[(90 * jobs + 99) // 100] AS p90_secs, waits[(99 * jobs + 99) // 100] AS p99_secs,
       waits[-1] AS max_secs, list_avg(waits) AS mean_secs
FROM (
    SELECT cluster_name, queue, list_sort(list(start_time - queued_time)) AS waits
    FROM job_history WHERE 0 < queued_time AND queued_time <= start_time GROUP BY ALL
)
