WITH changes AS (
    SELECT *, row_number() OVER series AS place, count(*) OVER (PARTITION BY instancetype, availabilityzone) AS ticks
    FROM {{price_ticks}}
    WINDOW series AS (PARTITION BY instancetype, availabilityzone ORDER BY second)
    QUALIFY price IS DISTINCT FROM lag(price) OVER series
)
SELECT instancetype, availabilityzone, quoted_at AS valid_from, lead(quoted_at) OVER series AS valid_to,
       price::DOUBLE AS spotprice, coalesce(lead(place) OVER series, ticks + 1) - place AS quotes
FROM changes
WINDOW series AS (PARTITION BY instancetype, availabilityzone ORDER BY second)
