SELECT cluster_name, queue, count(*) AS jobs,
       sum(if(exit_status = 0, cost, 0))::DOUBLE AS ok_cost,
       sum(if(exit_status BETWEEN 1 AND 127, cost, 0))::DOUBLE AS error_cost,
       sum(if(exit_status >= 128, cost, 0))::DOUBLE AS signal_cost,
       sum(if(exit_status < 0, cost, 0))::DOUBLE AS stopped_cost,
       sum(if(exit_status IS NULL, cost, 0))::DOUBLE AS unknown_cost,
       (error_cost + signal_cost + stopped_cost) / nullif(sum(cost), 0)::DOUBLE AS wasted_share
FROM {{costed_jobs}}
GROUP BY cluster_name, queue
