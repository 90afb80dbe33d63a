WITH calendar AS (
    SELECT unnest(generate_series(min(log_date), max(log_date), INTERVAL 1 DAY))::DATE AS log_date
    FROM torque_log
),
delivered AS (SELECT cluster_name, log_date, count(*) AS lines FROM torque_log GROUP BY ALL),
missing AS (
    SELECT *, log_date - row_number() OVER (PARTITION BY cluster_name ORDER BY log_date)::INT AS stretch
    FROM (
        SELECT cluster_name, log_date FROM (SELECT DISTINCT cluster_name FROM torque_log), calendar
        EXCEPT SELECT cluster_name, log_date FROM delivered
    )
),
gaps AS (
    SELECT cluster_name, min(log_date) AS gap_start, max(log_date) AS gap_end, count(*)::INT AS missing_days
    FROM missing GROUP BY cluster_name, stretch
)
SELECT gaps.*, earlier.lines AS lines_before, later.lines AS lines_after
FROM gaps
LEFT JOIN delivered earlier ON earlier.cluster_name = gaps.cluster_name AND earlier.log_date = gap_start - 1
LEFT JOIN delivered later ON later.cluster_name = gaps.cluster_name AND later.log_date = gap_end + 1
