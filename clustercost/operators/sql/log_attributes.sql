SELECT line_id, attr_key, arg_max(attr_value, place) AS attr_value
FROM {{record_tokens}}
WHERE scheduler = 'torque' AND NOT is_request
GROUP BY ALL
