SELECT id, cluster_name, instancetype, spotprice, job_cost FROM {{estimate_costs}}
