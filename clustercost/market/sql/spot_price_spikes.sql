SELECT instancetype, availabilityzone, quoted_at, price::DOUBLE AS spotprice,
       count(*) OVER last_week AS baseline_quotes, avg(price) OVER last_week AS baseline_price,
       baseline_quotes >= 3 AND 2 * price * baseline_quotes > 3 * sum(price) OVER last_week AS is_spike
FROM {{price_ticks}}
WINDOW last_week AS (
    PARTITION BY instancetype, availabilityzone ORDER BY second RANGE BETWEEN 604800 PRECEDING AND 1 PRECEDING
)
