-- Every job with its cheapest fitting offer in the home region.
SELECT * FROM {{fitting_pairs}}
WHERE region_code = 'arden-1' AND spotprice IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY spotprice, instancetype, offer_id) = 1
