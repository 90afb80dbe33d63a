SELECT family, sum(started)::BIGINT AS jobs, max(vcpus)::BIGINT AS peak_vcpus,
       first(second ORDER BY vcpus DESC, second) AS peak_time, max(instances)::BIGINT AS peak_instances
FROM (
    SELECT family, second, count(*) FILTER (change > 0) AS started,
           sum(sum(change * vcpu)) OVER timeline AS vcpus, sum(sum(change)) OVER timeline AS instances
    FROM {{fleet_changes}}
    GROUP BY family, second
    WINDOW timeline AS (PARTITION BY family ORDER BY second)
)
GROUP BY family
