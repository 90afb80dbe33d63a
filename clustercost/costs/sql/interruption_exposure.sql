SELECT instancetype, cap_percent, count(*) AS jobs, count(lost) AS exposed_jobs,
       coalesce(sum(lost), 0)::BIGINT AS lost_secs
FROM (
    SELECT id, instancetype, cap_percent,
           min(since - start_time) FILTER (price * 100 > ondemandprice::DECIMAL(14, 5) * cap_percent) AS lost
    FROM {{priced_stretches}}, (VALUES (40), (60), (100)) caps(cap_percent)
    GROUP BY ALL
)
GROUP BY ALL
