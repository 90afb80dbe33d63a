-- Every job with every offer, of any region, that fits it.
SELECT *, spotprice::DECIMAL(14, 5) AS price, round(price * instance_hours, 2) AS cost
FROM {{billable_jobs}}
JOIN offers ON vcpu >= num_cpus AND memory >= mem_gb
           AND (num_gpus = 0 OR (num_gpus > 0 AND instancetype LIKE 'p%'))
