SELECT cluster_name, increment_secs, count(*) AS jobs,
       sum(node_ct * walltime_secs)::BIGINT AS run_secs, sum(billed)::BIGINT AS billed_secs,
       sum(price * billed)::DOUBLE / 3600 AS billed_cost, sum(cost)::DOUBLE AS estimated_cost
FROM (
    SELECT *, node_ct * ceil((walltime_secs + 120) / increment_secs)::BIGINT * increment_secs AS billed
    FROM (SELECT *, unnest([1, 60, 3600]) AS increment_secs FROM {{costed_jobs}})
    WHERE walltime_secs >= 0
)
GROUP BY ALL
