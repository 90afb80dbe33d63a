SELECT region_code, instancetype,
       row_number() OVER (
           PARTITION BY region_code, instancetype
           ORDER BY quoted_at DESC NULLS LAST, availabilityzone, price NULLS LAST
       )::INT AS recency,
       availabilityzone, make_timestamp(epoch_us(quoted_at)) AS quoted_at, price AS spotprice
FROM (
    SELECT *, CASE WHEN regexp_full_match(spotprice, '\d+(\.\d+)?') THEN spotprice::DOUBLE END AS price
    FROM spot_quotes
)
JOIN (SELECT *, count(*) OVER (PARTITION BY region_code) AS zone_count FROM cloud_zones)
    ON availabilityzone = zone_name
WHERE productdescription = 'Linux/UNIX (VPC)' AND instancetype IS NOT NULL
QUALIFY recency <= zone_count
