SELECT num_cpus, mem_gb, num_gpus, count(*) AS jobs,
       row_number() OVER (
           PARTITION BY num_cpus, mem_gb, num_gpus ORDER BY spotprice, instancetype, offer_id
       )::INT AS offer_rank,
       offer_id, instancetype, spotprice
FROM {{fitting_pairs}}
WHERE region_code = 'arden-1' AND spotprice IS NOT NULL
GROUP BY num_cpus, mem_gb, num_gpus, offer_id, instancetype, spotprice
