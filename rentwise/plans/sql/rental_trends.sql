WITH stg_hud_rental AS (
SELECT upper(trim(region)) AS region,
       period,
       CASE WHEN lower(CAST(rental_price_index AS VARCHAR)) = 'nan' THEN NULL ELSE rental_price_index END AS rental_price_index,
       CASE WHEN regexp_full_match(trim(annual_change), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(annual_change) AS DOUBLE) END AS annual_change_pct
FROM raw_rental_index
WHERE region IS NOT NULL AND period IS NOT NULL AND rental_price_index IS NOT NULL
),
monthly AS (
SELECT region, CAST(date_trunc('month', period) AS DATE) AS month, avg(rental_price_index) AS rental_price_index
FROM stg_hud_rental GROUP BY 1, 2
)
SELECT a.region, a.month, a.rental_price_index,
       CASE WHEN b.rental_price_index <> 0 THEN (a.rental_price_index / b.rental_price_index - 1) * 100 END AS yoy_change_pct
FROM monthly a
LEFT JOIN monthly b ON a.region = b.region AND CAST(a.month - INTERVAL 12 MONTH AS DATE) = b.month
