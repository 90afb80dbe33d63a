WITH best AS (
    SELECT id, region_code, min(price) AS price FROM {{fitting_pairs}} WHERE spotprice > 0 GROUP BY ALL
),
totals AS (
    SELECT cluster_name, region_code, count(price) AS matched_jobs, count(*) - count(price) AS unmatched_jobs,
           coalesce(sum(round(price * instance_hours, 2)), 0)::DOUBLE AS total_cost
    FROM (SELECT * FROM {{billable_jobs}}, cloud_regions) LEFT JOIN best USING (id, region_code)
    GROUP BY ALL
)
SELECT *, row_number() OVER (
              PARTITION BY cluster_name ORDER BY unmatched_jobs, total_cost, region_code)::INT AS region_rank
FROM totals
