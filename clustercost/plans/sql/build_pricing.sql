SELECT entry_id, region.region_code, product.instancetype, vcpu, memory, gpu,
       round(usd::DECIMAL(30, 12), 5)::DECIMAL(18, 5)::DOUBLE AS ondemandprice,
       coalesce(round(spot.spotprice::DECIMAL(18, 12), 5)::DOUBLE, 0) AS spotprice,
       CASE WHEN spot.spotprice IS NULL THEN 0
            WHEN product.ondemandprice <> 0
            THEN trunc((product.ondemandprice - spot.spotprice) / product.ondemandprice * 100)::BIGINT
       END AS discount
FROM {{product_documents}} product
JOIN cloud_regions region ON lower(product.location_name) = lower(region.location_name)
LEFT JOIN {{lowest_spot_prices}} spot
    ON spot.region_code = region.region_code AND spot.instancetype = product.instancetype
WHERE is_eligible AND is_standard
  AND vcpu IS NOT NULL AND memory IS NOT NULL AND product.ondemandprice IS NOT NULL
