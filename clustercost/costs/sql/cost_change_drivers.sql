WITH months AS (
    SELECT cluster_name, group_name, log_year, log_month,
           sum(cost)::DOUBLE AS total_cost, sum(instance_hours)::DOUBLE AS instance_hours
    FROM {{costed_jobs}} GROUP BY ALL
)
SELECT this.*, prior.total_cost AS previous_cost, prior.instance_hours AS previous_hours,
       this.instance_hours / prior.instance_hours AS volume_factor,
       (this.total_cost / this.instance_hours) / (nullif(prior.total_cost, 0) / prior.instance_hours)
           AS rate_factor
FROM months this
JOIN months prior
    ON prior.cluster_name = this.cluster_name AND prior.group_name IS NOT DISTINCT FROM this.group_name
   AND prior.log_year * 12 + prior.log_month + 1 = this.log_year * 12 + this.log_month
WHERE this.instance_hours > 0 AND prior.instance_hours > 0
