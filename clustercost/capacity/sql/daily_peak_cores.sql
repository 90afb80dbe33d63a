WITH steps AS (
    SELECT cluster_name, second, lead(second) OVER timeline AS until, sum(sum(change)) OVER timeline AS cores
    FROM (
        SELECT cluster_name, unnest([start_time, end_time]) AS second, unnest([num_cores, -num_cores]) AS change
        FROM job_history WHERE num_cores > 0 AND 0 < start_time AND start_time < end_time
    )
    GROUP BY cluster_name, second
    WINDOW timeline AS (PARTITION BY cluster_name ORDER BY second)
),
pieces AS (
    SELECT cluster_name, day, cores, greatest(second, day * 86400) AS since,
           least(until, (day + 1) * 86400) - since AS secs,
           cores = max(cores) OVER (PARTITION BY cluster_name, day) AS at_peak
    FROM (SELECT *, unnest(generate_series(second // 86400, (until - 1) // 86400)) AS day FROM steps WHERE cores > 0)
)
SELECT cluster_name, DATE '1970-01-01' + day::INT AS usage_date, max(cores)::BIGINT AS peak_cores,
       min(since) FILTER (at_peak) AS peak_time, (sum(secs) FILTER (at_peak))::BIGINT AS secs_at_peak,
       sum(secs)::BIGINT AS busy_secs
FROM pieces
GROUP BY ALL
