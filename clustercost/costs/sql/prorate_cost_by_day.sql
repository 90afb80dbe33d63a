SELECT cluster_name, DATE '1970-01-01' + day::INT AS usage_date, count(*) AS jobs,
       sum(node_ct * secs)::BIGINT AS node_secs,
       sum(cost::DOUBLE * secs / (end_time - start_time)) AS accrued_cost
FROM (
    SELECT *, least(end_time, (day + 1) * 86400) - greatest(start_time, day * 86400) AS secs
    FROM (
        SELECT *, unnest(generate_series(start_time // 86400, (end_time - 1) // 86400)) AS day
        FROM {{costed_jobs}} WHERE 0 < start_time AND start_time < end_time
    )
)
GROUP BY ALL
