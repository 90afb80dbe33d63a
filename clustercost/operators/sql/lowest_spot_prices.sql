SELECT region_code, instancetype, zone_count, count(*) AS quotes_kept, max(quoted_at) AS newest_at,
       min(spotprice) FILTER (spotprice < 99) AS spotprice
FROM {{recent_quotes}}
JOIN (SELECT region_code, count(*) AS zone_count FROM cloud_zones GROUP BY ALL) USING (region_code)
GROUP BY ALL
