-- Everything that can be read from the end records of both four-field logs.
WITH tokens AS {{record_tokens}},
last_values AS (
    SELECT scheduler, line_id, attr_key, arg_max(attr_value, place) AS text
    FROM tokens WHERE NOT is_request GROUP BY ALL
),
readings AS (
    SELECT *,
           CASE WHEN regexp_full_match(text, '-?\d+') THEN try_cast(text AS BIGINT) END AS whole,
           [CASE WHEN regexp_full_match(field, '\d+(\.\d+)?') THEN try_cast(field AS DECIMAL(31, 12)) END
            FOR field IN list_reverse(string_split('0:0:' || text, ':'))] AS clock,
           CASE WHEN regexp_full_match(text[:-3], '\d+(\.\d+)?')
                THEN ceil(try_cast(text[:-3] AS DECIMAL(38, 12)))::HUGEINT END AS kilobytes
    FROM last_values
),
attributes AS (
    SELECT scheduler, line_id, map(list(attr_key), list({
               'text': text,
               'whole': whole,
               'secs': try_cast(floor(clock[1] + clock[2] * 60 + clock[3] * 3600) AS BIGINT),
               'gb': try_cast((kilobytes + 999999) // 1000000 AS BIGINT)
           })) AS a
    FROM readings GROUP BY ALL
),
requests AS (
    SELECT scheduler, line_id, string_split(arg_max(token, place), ':') AS segments
    FROM tokens WHERE is_request GROUP BY ALL
)
SELECT scheduler, line_id, line_id AS id, cluster_name, col0, col3, o_dt,
       col2 AS source_job_id, col1 AS job_status,
       year(o_dt)::INT AS log_year, month(o_dt)::INT AS log_month,
       day(o_dt)::INT AS log_day, hour(o_dt)::INT AS log_hour,
       a['user'].text AS user_name, a['group'].text AS group_name, a['owner'].text AS owner_name,
       a['jobname'].text AS job_name, a['queue'].text AS queue, a['account'].text AS account,
       a['exec_host'].text AS exec_host,
       a['resource_list_walltime'].text AS requested_clock,
       a['resources_used_walltime'].text AS used_clock,
       try_cast(a['exit_status'].whole AS INT) AS exit_status,
       try_cast(a['resource_list_nodect'].whole AS INT) AS node_ct,
       a['ctime'].whole AS created_time, a['qtime'].whole AS queued_time,
       a['etime'].whole AS eligible_time, a['start'].whole AS start_time, a['end'].whole AS end_time,
       string_split(segments[1], '=')[2] AS nodes,
       CASE WHEN regexp_full_match(nodes, '-?\d+') THEN try_cast(nodes AS BIGINT) END AS node_number,
       string_split(segments[2], '=')[2] AS cpus,
       CASE WHEN cpus IS NULL THEN try_cast(node_number::HUGEINT * 4 AS INT)
            WHEN regexp_full_match(cpus, '-?\d+') THEN try_cast(cpus AS INT) END AS num_cpus,
       (len(segments) >= 3)::INT AS num_gpus, segments[3] AS gpu_type,
       node_ct::BIGINT * num_cpus AS num_cores,
       if(a['resources_used_mem'].text <> '', a['resources_used_mem'].gb, 1) AS mem_gb,
       if(used_clock <> '', a['resources_used_walltime'].secs, 0) AS walltime_secs,
       if(a['resources_used_cput'].text <> '', a['resources_used_cput'].secs, 0) AS cpu_time,
       (((walltime_secs::HUGEINT * 5 + 9) // 18) / 1000)::FLOAT AS walltime_hrs,
       (((cpu_time::HUGEINT * 5 + 9) // 18) / 1000)::FLOAT AS cpu_time_hrs
FROM {{timed_lines}}
LEFT JOIN attributes USING (scheduler, line_id)
LEFT JOIN requests USING (scheduler, line_id)
WHERE col1 = 'E'
