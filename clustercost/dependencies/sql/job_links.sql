WITH jobs AS {{latest_runs}}
SELECT DISTINCT parent.id AS parent, child.id AS child, parent.failed AS parent_failed,
       parent.end_time < child.end_time AS is_forward, child.secs AS child_secs
FROM (SELECT *, unnest(regexp_split_to_array(depend, '[,:]')) AS piece FROM jobs) child
JOIN jobs parent ON parent.cluster_name = child.cluster_name AND parent.source_job_id = child.piece
WHERE parent.id <> child.id
