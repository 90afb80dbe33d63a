WITH lows AS (
    SELECT availabilityzone, instancetype, quoted_at::DATE AS day, min(price)::DOUBLE AS price
    FROM {{usable_quotes}} GROUP BY ALL
)
SELECT availabilityzone, a.instancetype AS type_a, b.instancetype AS type_b, count(*) AS common_days,
       CASE WHEN common_days >= 10 AND min(a.price) < max(a.price) AND min(b.price) < max(b.price)
            THEN corr(a.price, b.price) END AS correlation
FROM lows a JOIN lows b USING (availabilityzone, day)
WHERE a.instancetype < b.instancetype
GROUP BY 1, 2, 3
HAVING common_days >= 2
