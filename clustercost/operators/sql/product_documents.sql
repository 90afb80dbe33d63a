-- Every readable product document, with its size, price and qualifications.
WITH documents AS (
    SELECT entry_id, CASE WHEN json_valid(product_json) THEN product_json END AS document
    FROM price_list
),
named AS (
    SELECT entry_id, lower(name) AS name, arg_max_null(text, place) AS text
    FROM (
        SELECT entry_id, unnest(json_keys(document, '$.product.attributes')) AS name,
               unnest(document ->> '$.product.attributes.*') AS text,
               generate_subscripts(json_keys(document, '$.product.attributes'), 1) AS place
        FROM documents
    )
    GROUP BY 1, 2
),
attributes AS (SELECT entry_id, map(list(name), list(text)) AS a FROM named GROUP BY ALL)
SELECT entry_id, a['instancetype'] AS instancetype, a['location'] AS location_name,
       a['operatingsystem'] AS operating_system, a['tenancy'] AS tenancy,
       CASE WHEN regexp_full_match(a['vcpu'], '-?\d+') THEN try_cast(a['vcpu'] AS BIGINT) END AS vcpu,
       try_cast(round(try_cast(
           regexp_extract(replace(a['memory'], ',', ''), '\d+(\.\d+)?') AS DECIMAL(38, 12)
       )) AS BIGINT) AS memory,
       CASE WHEN a['gpu'] IS NULL THEN 0
            WHEN regexp_full_match(a['gpu'], '-?\d+') THEN try_cast(a['gpu'] AS BIGINT) END AS gpu,
       ((document -> '$.terms.OnDemand.*')[1] -> '$.priceDimensions.*')[1] ->> '$.pricePerUnit.USD' AS usd,
       CASE WHEN regexp_full_match(usd, '\d+(\.\d+)?') THEN usd::DOUBLE END AS ondemandprice,
       [lower(a[term]) FOR term IN
           ['operatingsystem', 'preinstalledsw', 'tenancy', 'capacitystatus', 'currentgeneration']
       ] IS NOT DISTINCT FROM ['linux', 'na', 'shared', 'used', 'yes'] AS is_eligible,
       coalesce(regexp_matches(lower(instancetype), '^[cmrp]([^.]*[^.an])?\.')
                AND split_part(lower(instancetype), '.', 2) NOT LIKE '%metal', false) AS is_standard
FROM documents LEFT JOIN attributes USING (entry_id)
WHERE json_type(document, '$.product.attributes') = 'OBJECT'
