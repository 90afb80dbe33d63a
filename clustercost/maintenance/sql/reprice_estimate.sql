WITH fresh AS (
    SELECT id, instancetype, round(spotprice::DECIMAL(14, 5) * instance_hours, 2) AS cost
    FROM {{billable_jobs}}
    JOIN {{build_pricing}} ON vcpu >= num_cpus AND memory >= mem_gb
                          AND (num_gpus = 0 OR (num_gpus > 0 AND instancetype LIKE 'p%'))
    WHERE region_code = 'arden-1'
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY spotprice, instancetype, entry_id) = 1
)
SELECT id, CASE WHEN stored.instancetype IS NULL THEN 'added' WHEN fresh.instancetype IS NULL THEN 'dropped'
                WHEN stored.instancetype <> fresh.instancetype THEN 'moved' ELSE 'repriced' END AS change_kind,
       stored.instancetype AS old_instancetype, fresh.instancetype AS new_instancetype,
       stored.cost::DOUBLE AS old_cost, fresh.cost::DOUBLE AS new_cost
FROM {{matched_jobs}} stored FULL JOIN fresh USING (id)
WHERE stored.instancetype IS DISTINCT FROM fresh.instancetype OR stored.cost IS DISTINCT FROM fresh.cost
