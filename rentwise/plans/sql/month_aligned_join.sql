WITH stg_hud_rental AS (
SELECT upper(trim(region)) AS region,
       period,
       CASE WHEN lower(CAST(rental_price_index AS VARCHAR)) = 'nan' THEN NULL ELSE rental_price_index END AS rental_price_index,
       CASE WHEN regexp_full_match(trim(annual_change), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(annual_change) AS DOUBLE) END AS annual_change_pct
FROM raw_rental_index
WHERE region IS NOT NULL AND period IS NOT NULL AND rental_price_index IS NOT NULL
),
stg_mortgage_rates AS (
SELECT date AS rate_date,
       trim(term) AS term,
       CASE WHEN regexp_full_match(trim(rate_pct), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(rate_pct) AS DOUBLE) END AS rate_pct,
       series,
       CASE series WHEN 'mortgage_special_rates' THEN 'Special (Discounted)'
                   WHEN 'mortgage_standard_rates' THEN 'Standard (Carded)'
                   WHEN 'mortgage_weighted_avg' THEN 'Weighted Average'
                   ELSE series END AS series_label
FROM raw_mortgage_rates
WHERE date IS NOT NULL AND rate_pct IS NOT NULL AND term IS NOT NULL
  AND term IN ('Floating', '6 months', '1 year', '18 months', '2 years', '3 years', '4 years', '5 years')
),
one_year_special_rates AS (
SELECT rate_date, rate_pct AS one_year_special_rate
FROM stg_mortgage_rates
WHERE term = '1 year' AND series = 'mortgage_special_rates'
)
SELECT r.region, r.period,
       CAST(year(r.period) AS INTEGER) AS year,
       CAST(month(r.period) AS INTEGER) AS month,
       r.rental_price_index,
       r.annual_change_pct AS rental_annual_change_pct,
       s.one_year_special_rate,
       CASE WHEN s.one_year_special_rate > 0
            THEN round(r.rental_price_index / s.one_year_special_rate * 100) / 100 END AS affordability_index
FROM stg_hud_rental r
LEFT JOIN one_year_special_rates s
  ON date_trunc('month', r.period) = date_trunc('month', s.rate_date)
