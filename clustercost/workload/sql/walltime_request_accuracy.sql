WITH clocks AS (
    SELECT cluster_name, queue,
           [split_part(clock, ':', 1)::BIGINT * 3600 + split_part(clock, ':', 2)::INT * 60
            + split_part(clock, ':', 3)::INT FOR clock IN [requested_clock, used_clock]
            IF regexp_full_match(clock, '\d{1,9}:\d\d:\d\d')] AS secs
    FROM {{torque_jobs}}
)
SELECT cluster_name, queue, least(10, 10 * secs[2] // secs[1])::INT AS used_tenths, count(*) AS jobs,
       sum(secs[1])::BIGINT AS requested_secs, sum(secs[2])::BIGINT AS used_secs
FROM clocks
WHERE len(secs) = 2 AND secs[1] > 0
GROUP BY ALL
