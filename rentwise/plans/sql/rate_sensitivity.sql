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
),
points AS (
SELECT c.region, r.one_year_special_rate - pr.one_year_special_rate AS x,
       c.listings / p.listings - 1 AS y
FROM listings_monthly c
JOIN listings_monthly p ON c.region = p.region AND CAST(c.month - INTERVAL 1 MONTH AS DATE) = p.month
JOIN monthly_rate r ON r.month = c.month AND r.one_year_special_rate IS NOT NULL
JOIN monthly_rate pr ON pr.month = p.month AND pr.one_year_special_rate IS NOT NULL
),
fits AS (
SELECT region, count(*) AS points, covar_pop(y, x) AS cxy, var_pop(x) AS vx, var_pop(y) AS vy
FROM points GROUP BY region
)
SELECT r.region, CAST(coalesce(f.points, 0) AS BIGINT) AS points,
       CASE WHEN f.points >= 2 AND f.vx > 0 THEN f.cxy / f.vx END AS slope,
       CASE WHEN f.points >= 2 AND f.vx > 0 AND f.vy > 0 THEN f.cxy / sqrt(f.vx * f.vy) END AS correlation
FROM (SELECT DISTINCT region FROM listings_monthly) r LEFT JOIN fits f ON r.region = f.region
