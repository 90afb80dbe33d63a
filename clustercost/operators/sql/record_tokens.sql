-- The key=value tokens of end records.
SELECT scheduler, line_id, cluster_name, log_date, place, token,
       starts_with(lower(token), 'resource_list.nodes') AS is_request,
       replace(lower(split_part(token, '=', 1)), '.', '_') AS attr_key,
       split_part(token, '=', 2) AS attr_value
FROM (
    SELECT *, unnest(string_split(col3, ' ')) AS token,
           generate_subscripts(string_split(col3, ' '), 1) AS place
    FROM {{log_lines}} WHERE col1 = 'E'
)
WHERE contains(token, '=')
