SELECT cluster_name, threshold_secs, count(*) FILTER (excess > 0) AS burst_jobs,
       sum(if(excess > 0, cost, 0))::DOUBLE AS burst_cost,
       sum(greatest(excess, 0))::BIGINT AS wait_saved_secs,
       burst_cost / nullif(sum(cost), 0)::DOUBLE AS cost_share
FROM (
    SELECT *, start_time - queued_time - threshold_secs AS excess
    FROM {{costed_jobs}}, (VALUES (600), (3600), (14400), (86400)) thresholds(threshold_secs)
    WHERE 0 < queued_time AND queued_time <= start_time
)
GROUP BY cluster_name, threshold_secs
