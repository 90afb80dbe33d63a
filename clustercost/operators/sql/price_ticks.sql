-- The lowest quote of each instant, and the second until which it holds.
SELECT *, lead(second, 1, 99999999999) OVER (
              PARTITION BY instancetype, availabilityzone ORDER BY second) AS held_until
FROM (
    SELECT instancetype, availabilityzone, second, quoted_at, min(price) AS price
    FROM {{usable_quotes}} GROUP BY ALL
)
