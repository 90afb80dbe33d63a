WITH log_events AS {{job_events}}
SELECT cluster_name, source_job_id, started.o_dt AS started_at, ended.o_dt AS ended_at,
       date_diff('second', started.o_dt, ended.o_dt) AS run_secs
FROM log_events started JOIN log_events ended USING (cluster_name, source_job_id)
WHERE started.event = 'S' AND ended.event = 'E' AND run_secs BETWEEN 0 AND 14 * 86400
