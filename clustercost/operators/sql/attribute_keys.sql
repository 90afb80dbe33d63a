SELECT attr_key, count(DISTINCT line_id) AS records, count(DISTINCT cluster_name) AS clusters,
       min(log_date) AS first_date, max(log_date) AS last_date
FROM (
    SELECT line_id, cluster_name, log_date, unnest(CASE
        WHEN NOT is_request THEN [attr_key]
        WHEN token LIKE '%:%:%'
            THEN ['resource_list_nodes', 'resource_list_cpu', 'resource_list_gpu', 'resource_list_gpu_type']
        ELSE ['resource_list_nodes', 'resource_list_cpu', 'resource_list_gpu'] END) AS attr_key
    FROM {{record_tokens}}
    WHERE scheduler = 'torque'
)
GROUP BY ALL
