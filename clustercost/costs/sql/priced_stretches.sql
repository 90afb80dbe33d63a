-- Every matched run with each price that held during it, or with nulls if none did.
SELECT id, job.instancetype, node_ct, start_time, end_time, ondemandprice, tick.price,
       CASE WHEN tick.price IS NOT NULL THEN greatest(start_time, second) END AS since,
       least(end_time, held_until) - since AS secs
FROM {{matched_jobs}} job
LEFT JOIN (SELECT * FROM {{price_ticks}} WHERE availabilityzone = 'arden-1a') tick
    ON tick.instancetype = job.instancetype AND second < end_time AND held_until > start_time
WHERE 0 < start_time AND start_time < end_time
