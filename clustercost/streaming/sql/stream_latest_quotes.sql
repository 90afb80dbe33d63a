SELECT instancetype, availabilityzone, region_code, max(quoted_at) AS quoted_at,
       first(price ORDER BY second DESC, price)::DOUBLE AS spotprice,
       min(price)::DOUBLE AS lowest_price, max(price)::DOUBLE AS highest_price
FROM {{usable_quotes}} JOIN cloud_zones ON zone_name = availabilityzone
GROUP BY ALL
