WITH changes AS {{fleet_changes}},
steps AS (
    SELECT instancetype, lead(second) OVER timeline - second AS secs, sum(sum(change)) OVER timeline AS demand
    FROM changes
    GROUP BY instancetype, second
    WINDOW timeline AS (PARTITION BY instancetype ORDER BY second)
),
reserved AS (
    SELECT instancetype, busy_percent,
           max(if(reached * 100 >= busy_percent * (SELECT max(second) - min(second) FROM changes), demand, 0))
               ::BIGINT AS instances
    FROM (SELECT *, sum(secs) OVER (PARTITION BY instancetype ORDER BY demand DESC) AS reached FROM steps),
         (VALUES (1), (10), (30), (60), (90)) levels(busy_percent)
    GROUP BY instancetype, busy_percent
)
SELECT reserved.*, sum(least(demand, instances) * secs)::BIGINT AS covered_secs,
       sum(greatest(demand - instances, 0) * secs)::BIGINT AS overflow_secs
FROM reserved JOIN steps USING (instancetype)
GROUP BY ALL
