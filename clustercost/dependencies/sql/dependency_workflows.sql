WITH RECURSIVE edges AS MATERIALIZED (
    SELECT unnest([parent, child]) AS here, unnest([child, parent]) AS there FROM {{job_links}}
),
reach(id, origin) AS (
    SELECT here, here FROM edges GROUP BY here HAVING here < min(there)
    UNION
    SELECT there, origin FROM reach JOIN edges ON here = id WHERE origin < there
)
SELECT id, cluster_name, source_job_id, workflow_id, count(*) OVER workflow AS workflow_jobs,
       (sum(core_secs) OVER workflow)::BIGINT AS workflow_core_secs
FROM {{latest_runs}} JOIN (SELECT id, min(origin) AS workflow_id FROM reach GROUP BY id) USING (id)
WINDOW workflow AS (PARTITION BY workflow_id)
