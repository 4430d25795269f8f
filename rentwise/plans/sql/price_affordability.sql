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
),
one_year_special_rates AS (
SELECT rate_date, rate_pct AS one_year_special_rate
FROM stg_mortgage_rates
WHERE term = '1 year' AND series = 'mortgage_special_rates'
),
listings_monthly AS (
SELECT region, CAST(date_trunc('month', CAST(timezone('UTC', fetched_at) AS DATE)) AS DATE) AS month,
       count(DISTINCT listing_id) AS listings,
       count(*) AS snapshots,
       avg(asking_price) AS avg_asking_price,
       avg(CAST(date_diff('day', CAST(timezone('UTC', listed_at) AS DATE), CAST(timezone('UTC', fetched_at) AS DATE)) AS DOUBLE)) AS avg_days_on_market
FROM (SELECT DISTINCT * FROM listing_snapshots)
GROUP BY 1, 2
),
monthly_rate AS (
SELECT CAST(date_trunc('month', rate_date) AS DATE) AS month, avg(one_year_special_rate) AS one_year_special_rate
FROM one_year_special_rates GROUP BY 1
)
SELECT l.region, l.month, l.avg_asking_price, r.one_year_special_rate,
       CASE WHEN r.one_year_special_rate > 0 AND l.avg_asking_price IS NOT NULL
            THEN round(l.avg_asking_price / r.one_year_special_rate * 100) / 100 END AS price_affordability_index
FROM listings_monthly l LEFT JOIN monthly_rate r ON l.month = r.month
