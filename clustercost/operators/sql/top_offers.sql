SELECT id, row_number() OVER (PARTITION BY id ORDER BY price, instancetype)::INT AS offer_rank,
       instancetype, price::DOUBLE AS spotprice,
       (price - min(price) OVER (PARTITION BY id))::DOUBLE AS extra_price
FROM (
    SELECT id, instancetype, min(price) AS price FROM {{fitting_pairs}}
    WHERE region_code = 'arden-1' AND spotprice IS NOT NULL GROUP BY ALL
)
QUALIFY offer_rank <= 3
