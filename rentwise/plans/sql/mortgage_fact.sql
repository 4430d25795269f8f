WITH stg_mortgage_rates AS (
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
)
SELECT CAST(date_trunc('month', rate_date) AS DATE) AS month, term, series,
       count(*) AS readings, avg(rate_pct) AS rate_pct
FROM stg_mortgage_rates
GROUP BY 1, 2, 3
