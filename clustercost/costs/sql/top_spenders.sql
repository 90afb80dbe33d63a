WITH spenders AS (
    SELECT cluster_name, user_name, count(*) AS jobs, sum(cost) AS spent,
           sum(sum(cost)) OVER (PARTITION BY cluster_name) AS cluster_cost,
           first(id ORDER BY cost DESC, id) AS dearest_id
    FROM {{costed_jobs}} GROUP BY cluster_name, user_name
)
SELECT cluster_name,
       row_number() OVER (PARTITION BY cluster_name ORDER BY spent DESC, user_name)::INT AS spend_rank,
       user_name, jobs, spent::DOUBLE AS total_cost,
       spent::DOUBLE / nullif(cluster_cost, 0)::DOUBLE AS cost_share, dearest_id
FROM spenders
WHERE user_name IS NOT NULL
QUALIFY spend_rank <= 10
