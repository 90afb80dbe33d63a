SELECT id, instancetype, coalesce(sum(secs), 0)::BIGINT AS priced_secs,
       end_time - start_time - priced_secs AS unpriced_secs,
       sum(price * secs)::DOUBLE / priced_secs AS mean_price,
       mean_price * node_ct * priced_secs / 3600 AS history_cost
FROM {{priced_stretches}}
GROUP BY id, instancetype, node_ct, start_time, end_time
