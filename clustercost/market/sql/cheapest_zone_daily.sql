WITH ticks AS (SELECT * FROM {{price_ticks}} JOIN cloud_zones ON zone_name = availabilityzone)
SELECT region_code, instancetype, DATE '1970-01-01' + day::INT AS price_date, count(*)::INT AS zones_priced,
       first(zone_name ORDER BY price, zone_name) AS best_zone,
       min(price)::DOUBLE AS best_price, max(price)::DOUBLE AS worst_price
FROM (
    SELECT *, unnest(range(
                  second // 86400, least(held_until // 86400, (SELECT max(second) // 86400 + 1 FROM ticks))
              )) AS day
    FROM ticks
)
GROUP BY ALL
