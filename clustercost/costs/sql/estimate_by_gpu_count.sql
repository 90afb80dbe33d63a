WITH asking AS (
    SELECT *, try_cast(gpu_type[6:] AS INT) AS gpus_wanted FROM {{billable_jobs}}
    WHERE regexp_full_match(gpu_type, 'gpus=\d{1,9}') AND gpus_wanted > 0
),
chosen AS (
    SELECT id, first(offers ORDER BY spotprice, instancetype, offer_id) AS standard,
           first(offers ORDER BY spotprice, instancetype, offer_id) FILTER (gpu >= gpus_wanted) AS enough
    FROM asking JOIN offers ON vcpu >= num_cpus AND memory >= mem_gb
    WHERE region_code = 'arden-1' AND spotprice IS NOT NULL AND instancetype LIKE 'p%'
    GROUP BY id
)
SELECT id, gpus_wanted, standard.instancetype AS standard_type, enough.instancetype AS instancetype,
       enough.gpu AS gpu, enough.spotprice AS spotprice,
       round(enough.spotprice::DECIMAL(14, 5) * instance_hours, 2)::DOUBLE AS job_cost,
       standard IS NOT NULL AND coalesce(standard.gpu < gpus_wanted, true) AS undersized
FROM asking LEFT JOIN chosen USING (id)
