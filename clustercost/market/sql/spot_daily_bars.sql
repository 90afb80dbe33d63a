WITH ticks AS {{price_ticks}},
weighted AS (
    SELECT instancetype, availabilityzone, day, sum(price * secs)::DOUBLE / sum(secs) AS weighted_price
    FROM (
        SELECT *, least(held_until, (day + 1) * 86400) - greatest(second, day * 86400) AS secs
        FROM ticks
        JOIN (SELECT DISTINCT instancetype, availabilityzone, second // 86400 AS day FROM ticks)
            USING (instancetype, availabilityzone)
    )
    WHERE secs > 0
    GROUP BY ALL
)
SELECT instancetype, availabilityzone, quoted_at::DATE AS quote_date, count(*) AS quotes,
       arg_min(price, second)::DOUBLE AS open_price, max(price)::DOUBLE AS high_price,
       min(price)::DOUBLE AS low_price, arg_max(price, second)::DOUBLE AS close_price, weighted_price
FROM (SELECT *, second // 86400 AS day FROM ticks) JOIN weighted USING (instancetype, availabilityzone, day)
GROUP BY ALL
