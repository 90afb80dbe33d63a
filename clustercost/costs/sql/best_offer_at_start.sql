SELECT id, pair.instancetype, tick.price::DOUBLE AS spotprice, quoted_at,
       round(tick.price * instance_hours, 2)::DOUBLE AS job_cost
FROM (SELECT id, instancetype, start_time, instance_hours FROM {{fitting_pairs}} WHERE region_code = 'arden-1') pair
ASOF JOIN (SELECT * FROM {{price_ticks}} WHERE availabilityzone = 'arden-1a') tick
    ON tick.instancetype = pair.instancetype AND pair.start_time >= tick.second
QUALIFY row_number() OVER (PARTITION BY id ORDER BY tick.price, pair.instancetype) = 1
