SELECT bucket, count(*) AS jobs, max(cost)::DOUBLE AS max_cost, min(cost)::DOUBLE AS min_cost,
       sum(cost)::DOUBLE AS total_cost,
       sum(sum(cost)) OVER (ORDER BY bucket)::DOUBLE / nullif(sum(sum(cost)) OVER (), 0)::DOUBLE
           AS cumulative_share
FROM (
    SELECT cost, ((row_number() OVER (ORDER BY cost DESC, id) - 1) * 100 // count(*) OVER () + 1)::INT AS bucket
    FROM {{costed_jobs}}
)
GROUP BY bucket
