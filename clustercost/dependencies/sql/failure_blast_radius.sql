WITH RECURSIVE links AS MATERIALIZED {{job_links}},
jobs AS {{latest_runs}},
reach(origin, id, distance) USING KEY (origin, id) AS (
    SELECT DISTINCT parent, parent, 0 FROM links
    WHERE parent_failed AND parent NOT IN (SELECT child FROM links WHERE parent_failed)
    UNION ALL
    SELECT DISTINCT reach.origin, child, reach.distance + 1
    FROM reach JOIN links ON parent = reach.id
    ANTI JOIN recurring.reach seen ON seen.origin = reach.origin AND seen.id = child
),
radii AS (
    SELECT origin AS id, count(*) AS descendants, count(*) FILTER (failed) AS failed_descendants,
           max(distance) AS farthest, sum(core_secs)::BIGINT AS downstream_core_secs
    FROM reach JOIN jobs USING (id) WHERE distance > 0 GROUP BY origin
)
SELECT id, cluster_name, source_job_id, radii.* EXCLUDE (id) FROM jobs JOIN radii USING (id)
