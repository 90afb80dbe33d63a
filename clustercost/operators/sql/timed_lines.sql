-- Log lines with their record time, where it is valid.
SELECT *, CASE WHEN regexp_full_match(col0, '\d\d?/\d\d?/\d{4} \d\d?:\d\d?:\d\d?')
               THEN try_strptime(col0, '%m/%d/%Y %H:%M:%S') END AS o_dt
FROM {{log_lines}}
