SELECT cluster_name, host, count(*) AS jobs, try_cast(sum(cores * (end_time - start_time)) AS BIGINT) AS core_secs,
       max(cores)::BIGINT AS max_job_cores, max(end_time) AS last_end
FROM (
    SELECT line_id, cluster_name, part.host AS host, start_time, end_time, sum(high - low + 1) AS cores
    FROM (
        SELECT *, regexp_extract(entry, '^([^/]+)/(\d{1,9})(?:-(\d{1,9}))?$', ['host', 'a', 'b']) AS part,
               try_cast(part['a'] AS BIGINT) AS low, coalesce(try_cast(part['b'] AS BIGINT), low) AS high
        FROM {{host_entries}}
    )
    WHERE low <= high
    GROUP BY ALL
)
GROUP BY ALL
