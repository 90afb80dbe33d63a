SELECT cluster_name, source_job_id, min(o_dt) FILTER (event = 'Q') AS queued_at,
       min(o_dt) FILTER (event = 'S') AS first_start, max(o_dt) FILTER (event = 'S') AS last_start,
       max(o_dt) FILTER (event = 'E') AS ended_at, count(*) FILTER (event = 'S') AS starts,
       date_diff('second', queued_at, first_start) AS wait_secs,
       last(event ORDER BY o_dt, precedence) AS last_event
FROM {{job_events}}
GROUP BY cluster_name, source_job_id
