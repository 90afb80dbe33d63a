-- Instance number k is busy while demand reaches k, and survives pauses of up to 600 seconds.
WITH runs AS (
    SELECT * FROM {{matched_jobs}} WHERE node_ct > 0 AND 0 < start_time AND start_time < end_time
),
changes AS (
    SELECT cluster_name, instancetype, spotprice, second, sum(change) AS change
    FROM (SELECT *, unnest([start_time, end_time]) AS second, unnest([node_ct, -node_ct]) AS change
          FROM runs)
    GROUP BY ALL
),
steps AS (
    SELECT *, (sum(change) OVER pool)::BIGINT AS demand, lead(second) OVER pool AS until
    FROM changes
    WINDOW pool AS (PARTITION BY cluster_name, instancetype, spotprice ORDER BY second)
),
stints AS (
    SELECT *, lead(second) OVER (
                  PARTITION BY cluster_name, instancetype, spotprice, k ORDER BY second
              ) - until AS pause
    FROM (SELECT *, unnest(range(demand)) AS k FROM steps)
)
SELECT cluster_name, instancetype, spotprice, any_value(requested) AS requested,
       count(*) FILTER (pause IS NULL OR pause > 600) AS launches,
       sum(until - second)::BIGINT AS busy_secs, sum(least(pause, 600))::BIGINT AS idle_secs,
       idle_secs * spotprice / 3600 AS idle_cost
FROM stints
JOIN (SELECT cluster_name, instancetype, spotprice, sum(node_ct)::BIGINT AS requested
      FROM runs GROUP BY ALL) USING (cluster_name, instancetype, spotprice)
GROUP BY cluster_name, instancetype, spotprice
