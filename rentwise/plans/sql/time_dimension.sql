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
months AS (
SELECT date_trunc('month', period) AS m FROM stg_hud_rental
UNION ALL SELECT date_trunc('month', rate_date) FROM stg_mortgage_rates
UNION ALL SELECT date_trunc('month', CAST(timezone('UTC', fetched_at) AS DATE)) FROM listing_snapshots
), span AS (SELECT min(m) AS lo, max(m) AS hi FROM months)
SELECT CAST(year(d) * 100 + month(d) AS INTEGER) AS date_id, CAST(d AS DATE) AS month_start,
       CAST(year(d) AS INTEGER) AS year, CAST(month(d) AS INTEGER) AS month, CAST(quarter(d) AS INTEGER) AS quarter
FROM span, LATERAL (SELECT unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 MONTH)) AS d)
WHERE lo IS NOT NULL
