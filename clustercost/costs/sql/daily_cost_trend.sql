WITH busy AS (
    SELECT cluster_name, end_time // 86400 AS day, count(*) AS jobs, sum(cost) AS cost
    FROM {{costed_jobs}} WHERE end_time > 0 GROUP BY ALL
),
days AS (
    SELECT cluster_name, DATE '1970-01-01' + day::INT AS cost_date,
           coalesce(jobs, 0) AS jobs, coalesce(cost, 0) AS cost
    FROM (SELECT cluster_name, unnest(generate_series(min(day), max(day))) AS day FROM busy GROUP BY 1)
    LEFT JOIN busy USING (cluster_name, day)
)
SELECT cluster_name, cost_date, jobs, cost::DOUBLE AS day_cost,
       avg(cost) OVER (PARTITION BY cluster_name ORDER BY cost_date ROWS 6 PRECEDING) AS week_average,
       sum(cost) OVER (PARTITION BY cluster_name, date_trunc('month', cost_date) ORDER BY cost_date)::DOUBLE
           AS month_to_date
FROM days
