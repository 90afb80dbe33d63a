SELECT (4 - grouping(log_month) - grouping(cluster_name) - grouping(group_name) - grouping(user_name))::INT
           AS depth,
       log_year, log_month, cluster_name, group_name, user_name, count(*) AS jobs,
       sum(instance_hours)::DOUBLE AS instance_hours, sum(cost)::DOUBLE AS total_cost
FROM {{costed_jobs}}
GROUP BY ROLLUP ((log_year, log_month), cluster_name, group_name, user_name)
HAVING jobs > 0
