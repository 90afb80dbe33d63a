SELECT line_id, cluster_name, source_job_id, o_dt, o_dt::DATE AS record_date, user_name, group_name,
       queue, job_name AS jobname, exit_status,
       walltime_secs AS resources_used_walltime_secs, cpu_time AS resources_used_cput,
       mem_gb AS resources_used_mem_gb, walltime_hrs AS resources_used_walltime_hrs,
       cpu_time_hrs AS resources_used_cput_hrs, node_ct AS resource_list_nodect,
       num_cpus AS resource_list_cpu, num_gpus AS resource_list_gpu, gpu_type AS resource_list_gpu_type,
       try_cast(node_number::HUGEINT * num_cpus AS BIGINT) AS resource_list_cores,
       queued_time AS qtime, created_time AS ctime, eligible_time AS etime, start_time, end_time
FROM {{parsed_jobs}}
WHERE scheduler = 'sge'
