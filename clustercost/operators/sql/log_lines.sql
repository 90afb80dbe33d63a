-- The lines of both four-field logs.
SELECT 'torque' AS scheduler, line_id, cluster_name, log_date, col0, col1, col2, col3
FROM torque_log
UNION ALL
SELECT 'sge', line_id, cluster_name, log_date,
       nullif(split_part(raw_line, ';', 1), ''), nullif(split_part(raw_line, ';', 2), ''),
       nullif(split_part(raw_line, ';', 3), ''), nullif(split_part(raw_line, ';', 4), '')
FROM sge_log
WHERE regexp_matches(raw_line, '\S')
