-- The instances that matched runs take up and give back.
SELECT instancetype, split_part(instancetype, '.', 1) AS family, vcpu,
       unnest([start_time, end_time]) AS second, unnest([node_ct, -node_ct]) AS change
FROM {{matched_jobs}}
WHERE node_ct > 0 AND 0 < start_time AND start_time < end_time
