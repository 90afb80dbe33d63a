WITH stored AS (
    SELECT * FROM offers QUALIFY offer_id = min(offer_id) OVER (PARTITION BY region_code, instancetype)
),
fresh AS (
    SELECT * FROM {{build_pricing}}
    QUALIFY entry_id = min(entry_id) OVER (PARTITION BY region_code, instancetype)
)
SELECT region_code, instancetype, CASE
           WHEN offer_id IS NULL THEN 'added'
           WHEN entry_id IS NULL THEN 'dropped'
           WHEN stored.vcpu IS DISTINCT FROM fresh.vcpu OR stored.memory IS DISTINCT FROM fresh.memory
             OR stored.gpu IS DISTINCT FROM fresh.gpu
             OR round(stored.spotprice, 5) IS DISTINCT FROM round(fresh.spotprice, 5)
             OR round(stored.ondemandprice, 5) IS DISTINCT FROM round(fresh.ondemandprice, 5) THEN 'changed'
           ELSE 'same' END AS change_kind,
       stored.spotprice AS old_spotprice, fresh.spotprice AS new_spotprice,
       stored.ondemandprice AS old_ondemandprice, fresh.ondemandprice AS new_ondemandprice
FROM stored FULL JOIN fresh USING (region_code, instancetype)
