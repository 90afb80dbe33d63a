SELECT cluster_name, source_job_id, if(event = 'S', 'running', 'waiting') AS job_state, o_dt AS since,
       date_diff('second', o_dt, max(o_dt) OVER (PARTITION BY cluster_name)) AS open_secs
FROM {{job_events}}
QUALIFY row_number() OVER (PARTITION BY cluster_name, source_job_id ORDER BY o_dt DESC, precedence DESC) = 1
    AND event IN ('Q', 'R', 'S')
