-- The row counts of the stage profile, whose schema texts SQL doesn't state.
WITH home AS (SELECT * FROM offers WHERE region_code = 'arden-1'),
feasible AS (SELECT * FROM {{fitting_pairs}} WHERE region_code = 'arden-1' AND spotprice IS NOT NULL)
SELECT 'jobs' AS stage, count(*) AS row_count FROM job_history
UNION ALL SELECT 'cpu_jobs', count(*) FROM job_history WHERE num_gpus = 0
UNION ALL SELECT 'gpu_jobs', count(*) FROM job_history WHERE num_gpus > 0
UNION ALL SELECT 'offers', count(*) FROM home
UNION ALL SELECT 'gpu_offers', count(*) FROM home WHERE instancetype LIKE 'p%'
UNION ALL SELECT 'cpu_pairs', count(*) FROM job_history JOIN home ON num_gpus = 0
UNION ALL SELECT 'gpu_pairs', count(*) FROM job_history JOIN home ON num_gpus > 0 AND instancetype LIKE 'p%'
UNION ALL SELECT 'cpu_feasible', count(*) FROM feasible WHERE num_gpus = 0
UNION ALL SELECT 'gpu_feasible', count(*) FROM feasible WHERE num_gpus > 0
UNION ALL SELECT 'estimate', count(DISTINCT id) FROM feasible
