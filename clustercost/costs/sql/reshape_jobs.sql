SELECT id, instancetype, instances, fleet_price::DOUBLE AS hourly_price,
       round(fleet_price * hours, 2)::DOUBLE AS job_cost
FROM (
    SELECT id, hours, instancetype, greatest(ceil(num_cores / vcpu), ceil(mem_gb / memory))::BIGINT AS instances,
           instances * spotprice::DECIMAL(14, 5) AS fleet_price
    FROM {{billable_jobs}}, offers
    WHERE num_gpus = 0 AND num_cores > 0 AND mem_gb IS NOT NULL
      AND region_code = 'arden-1' AND spotprice > 0 AND vcpu > 0 AND memory > 0
)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY fleet_price, instances, instancetype) = 1
