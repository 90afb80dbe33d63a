WITH RECURSIVE links AS MATERIALIZED (SELECT * FROM {{job_links}} WHERE is_forward),
jobs AS (SELECT * FROM {{latest_runs}} WHERE id IN (SELECT unnest([parent, child]) FROM links)),
chains(id, depth, path_secs) AS (
    SELECT id, 0, secs FROM jobs
    UNION ALL
    SELECT child, depth + 1, max(path_secs + child_secs) FROM chains JOIN links ON parent = id GROUP BY 1, 2
),
longest AS (SELECT id, max(path_secs) AS path_secs, max(depth) AS depth FROM chains GROUP BY id),
critical AS (
    SELECT child AS id, first(parent ORDER BY path_secs DESC, parent) AS critical_parent
    FROM links JOIN longest ON longest.id = parent GROUP BY child
)
SELECT id, cluster_name, source_job_id, path_secs, depth, critical_parent
FROM jobs JOIN longest USING (id) LEFT JOIN critical USING (id)
