SELECT instancetype, count(*) AS jobs, sum(billed)::DOUBLE AS instance_hours,
       sum(cost)::DOUBLE AS spot_cost, sum(list_cost)::DOUBLE AS ondemand_cost,
       (sum(list_cost) - sum(cost))::DOUBLE AS saving,
       sum((vcpu - num_cpus) * billed)::DOUBLE AS spare_vcpu_hours,
       sum((memory - mem_gb) * billed)::DOUBLE AS spare_gb_hours
FROM (
    SELECT *, instance_hours AS billed, round(ondemandprice::DECIMAL(14, 5) * instance_hours, 2) AS list_cost
    FROM {{costed_jobs}}
)
GROUP BY instancetype
