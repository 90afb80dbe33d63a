SELECT id, cluster_name, source_job_id, job_status, log_year, log_month, log_day, log_hour,
       user_name, group_name, owner_name, job_name, queue, exit_status, node_ct, num_cpus, num_gpus,
       gpu_type, num_cores, mem_gb, walltime_secs, cpu_time, walltime_hrs, cpu_time_hrs,
       created_time, queued_time, start_time, end_time,
       instancetype, vcpu, memory, gpu, ondemandprice, spotprice, discount,
       cost::DOUBLE::FLOAT AS job_cost
FROM {{matched_jobs}}
