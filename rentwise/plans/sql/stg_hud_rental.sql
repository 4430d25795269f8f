SELECT upper(trim(region)) AS region,
       period,
       CASE WHEN lower(CAST(rental_price_index AS VARCHAR)) = 'nan' THEN NULL ELSE rental_price_index END AS rental_price_index,
       CASE WHEN regexp_full_match(trim(annual_change), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(annual_change) AS DOUBLE) END AS annual_change_pct
FROM raw_rental_index
WHERE region IS NOT NULL AND period IS NOT NULL AND rental_price_index IS NOT NULL
