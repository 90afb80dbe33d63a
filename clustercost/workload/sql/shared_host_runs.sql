WITH stays AS (
    SELECT DISTINCT line_id, cluster_name, start_time, end_time, split_part(entry, '/', 1) AS host
    FROM {{host_entries}} WHERE contains(entry, '/') AND host <> ''
),
meetings AS (
    SELECT run.line_id, cluster_name, host, other.line_id AS neighbour,
           greatest(run.start_time, other.start_time) AS since, least(run.end_time, other.end_time) AS until
    FROM stays run JOIN stays other USING (cluster_name, host)
    WHERE run.line_id <> other.line_id AND run.start_time < other.end_time AND other.start_time < run.end_time
)
SELECT line_id, cluster_name, count(DISTINCT neighbour) AS neighbours, count(DISTINCT host) AS shared_hosts,
       sum(greatest(until - greatest(since, covered), 0))::BIGINT AS shared_secs
FROM (
    SELECT *, max(until) OVER (
                  PARTITION BY line_id ORDER BY since ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered
    FROM meetings
)
GROUP BY ALL
