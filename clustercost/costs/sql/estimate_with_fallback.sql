WITH options AS (
    SELECT id, instancetype, offer_id, instance_hours,
           unnest(['spot', 'on_demand']) AS market, unnest([spotprice, ondemandprice]) AS hourly_price
    FROM {{fitting_pairs}} WHERE region_code = 'arden-1'
),
best AS (
    SELECT * FROM options WHERE hourly_price > 0
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY hourly_price, instancetype, offer_id, market DESC) = 1
)
SELECT id, instancetype, market, hourly_price,
       round(hourly_price::DECIMAL(14, 5) * instance_hours, 2)::DOUBLE AS job_cost
FROM job_history LEFT JOIN best USING (id)
