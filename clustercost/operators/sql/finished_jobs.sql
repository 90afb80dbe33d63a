SELECT line_id, cluster_name, source_job_id, job_status, o_dt, o_dt::DATE AS record_date,
       log_year, log_month, log_day, log_hour
FROM {{torque_jobs}}
