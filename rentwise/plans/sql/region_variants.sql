SELECT upper(trim(region)) AS region,
       count(DISTINCT region) AS spellings,
       count(*) AS row_count,
       list_sort(list(DISTINCT region)) AS variants
FROM raw_rental_index
WHERE region IS NOT NULL AND period IS NOT NULL AND rental_price_index IS NOT NULL
GROUP BY upper(trim(region))
