WITH pairs AS (
    SELECT offer_id, num_gpus, spotprice IS NOT NULL AND 1 = row_number() OVER (
               PARTITION BY id, region_code ORDER BY spotprice NULLS LAST, instancetype, offer_id) AS wins
    FROM {{fitting_pairs}}
)
SELECT offer_id, region_code, instancetype, count(*) FILTER (num_gpus = 0) AS cpu_jobs_fit,
       count(*) FILTER (num_gpus > 0) AS gpu_jobs_fit, count(*) FILTER (wins) AS jobs_won
FROM offers LEFT JOIN pairs USING (offer_id)
GROUP BY ALL
