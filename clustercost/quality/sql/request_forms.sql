WITH requests AS (
    SELECT line_id, regexp_replace(arg_max(token, place), '^[^=]*=', '') AS request
    FROM {{record_tokens}} WHERE scheduler = 'torque' AND is_request GROUP BY line_id
)
SELECT regexp_replace(request, '[0-9]+', 'N', 'g') AS form, count(*) AS records,
       count(DISTINCT cluster_name) AS clusters, min(request) AS example,
       count(*) FILTER (num_cpus IS NULL) AS without_cpus,
       count(*) FILTER (num_gpus > 0) AS read_as_gpu,
       count(*) FILTER (contains(request, 'gpus=')) AS naming_gpus
FROM {{torque_jobs}} LEFT JOIN requests USING (line_id)
GROUP BY ALL
