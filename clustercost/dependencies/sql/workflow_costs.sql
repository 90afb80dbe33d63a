SELECT cluster_name, workflow_id, count(*) AS jobs, count(*) FILTER (cost IS NULL) AS unpriced_jobs,
       count(DISTINCT instancetype) AS instance_types, coalesce(sum(cost), 0)::DOUBLE AS total_cost,
       coalesce(sum(cost) FILTER (exit_status <> 0), 0)::DOUBLE AS failed_cost
FROM {{dependency_workflows}}
LEFT JOIN (SELECT id, instancetype, exit_status, cost FROM {{matched_jobs}}) USING (id)
GROUP BY ALL
