WITH days AS (
    SELECT cluster_name, group_name, make_timestamp(end_time * 1000000)::DATE AS day, sum(cost) AS cost
    FROM {{matched_jobs}} WHERE cost > 0 AND end_time IS NOT NULL GROUP BY ALL
),
running AS (
    SELECT *, date_trunc('month', day)::DATE AS month_start,
           sum(cost) OVER (PARTITION BY cluster_name, group_name, date_trunc('month', day) ORDER BY day) AS total
    FROM days
)
SELECT cluster_name, group_name, month_start, budget, min(day) AS crossed_on, min(total)::DOUBLE AS spent
FROM running JOIN (VALUES (10), (100), (1000), (10000)) budgets(budget) ON total >= budget
GROUP BY ALL
