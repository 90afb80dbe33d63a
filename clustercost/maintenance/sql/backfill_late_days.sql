SELECT record_date, sum(late)::BIGINT AS late_lines, count(*) FILTER (late < lines) AS records_before,
       count(*) FILTER (late = lines) AS records_added, count(*) AS records_after
FROM (
    SELECT o_dt::DATE AS record_date, count(*) AS lines, count(*) FILTER (log_date > o_dt::DATE) AS late
    FROM {{timed_lines}}
    WHERE scheduler = 'torque' AND col1 = 'E' AND o_dt IS NOT NULL
    GROUP BY cluster_name, col0, col2, col3, o_dt
)
GROUP BY record_date
HAVING late_lines > 0
