SELECT instancetype, availabilityzone, epoch(quoted_at)::BIGINT AS second,
       make_timestamp(epoch_us(quoted_at)) AS quoted_at, try_cast(spotprice AS DECIMAL(20, 12)) AS price
FROM spot_quotes
WHERE productdescription = 'Linux/UNIX (VPC)' AND instancetype IS NOT NULL
  AND availabilityzone IS NOT NULL AND quoted_at IS NOT NULL
  AND regexp_full_match(spotprice, '\d+(\.\d+)?') AND price < 99
