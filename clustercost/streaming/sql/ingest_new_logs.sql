SELECT line_id, cluster_name, source_job_id, log_year, log_month, log_day, user_name, queue, account,
       exit_status, node_ct, num_cpus, num_gpus, mem_gb, walltime_secs, cpu_time
FROM {{torque_jobs}}
