WITH priced AS (
    SELECT * EXCLUDE (spotprice), spotprice::DECIMAL(14, 5) AS price,
           round(walltime_hrs::DOUBLE::DECIMAL(20, 3) * node_ct * price, 2) AS cost,
           row_number() OVER (PARTITION BY cluster_name, col0, source_job_id, col3) > 1 AS is_resent
    FROM {{torque_jobs}}
    JOIN (SELECT line_id, spotprice FROM {{estimate_all_schedulers}} WHERE scheduler = 'torque')
        USING (line_id)
)
SELECT cluster_name, CASE
           WHEN is_resent THEN 'resent'
           WHEN num_cpus IS NULL OR mem_gb IS NULL THEN 'unknown_needs'
           WHEN price IS NULL THEN 'no_offer'
           WHEN cost IS NULL THEN 'unknown_usage'
           WHEN price = 0 THEN 'unquoted'
           ELSE 'priced' END AS outcome,
       count(*) AS records, coalesce(sum(cost), 0)::DOUBLE AS total_cost
FROM priced
GROUP BY ALL
