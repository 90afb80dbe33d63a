SELECT line_id, cluster_name, log_date, CASE
    WHEN col1 IS NULL OR col1 NOT IN ('Q', 'S', 'E', 'R', 'D', 'A') THEN 'bad_type'
    WHEN o_dt IS NULL THEN 'bad_time'
    WHEN col2 IS NULL OR col2 = '' THEN 'no_job_id'
    WHEN line_id > min(line_id) OVER (PARTITION BY cluster_name, col0, col1, col2, col3) THEN 'repeat'
    WHEN col1 <> 'E' THEN NULL
    WHEN col3 IS NULL OR col3 = '' THEN 'no_detail'
    WHEN len([t FOR t IN string_split(col3, ' ') IF NOT contains(t, '=')]) > 0 THEN 'bad_token'
    WHEN len([t FOR t IN string_split(lower(col3), ' ') IF starts_with(t, 'resource_list.nodes')]) = 0
        THEN 'no_request'
    END AS reason
FROM {{timed_lines}}
WHERE scheduler = 'torque'
QUALIFY reason IS NOT NULL
