WITH prices AS (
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
),
gaps AS (
WITH lenient AS (
SELECT period,
       CASE WHEN regexp_full_match(trim(period), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(round(TRY_CAST(trim(period) AS DOUBLE)) AS INTEGER) END AS consent_year,
       CASE WHEN regexp_full_match(trim(houses), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(round(TRY_CAST(trim(houses) AS DOUBLE)) AS BIGINT) END AS houses,
       CASE WHEN regexp_full_match(trim(apartments), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(round(TRY_CAST(trim(apartments) AS DOUBLE)) AS BIGINT) END AS apartments,
       CASE WHEN regexp_full_match(trim(retirement_units), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(round(TRY_CAST(trim(retirement_units) AS DOUBLE)) AS BIGINT) END AS retirement_units,
       CASE WHEN regexp_full_match(trim(townhouses), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(round(TRY_CAST(trim(townhouses) AS DOUBLE)) AS BIGINT) END AS townhouses,
       CASE WHEN regexp_full_match(trim(all_dwellings), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(round(TRY_CAST(trim(all_dwellings) AS DOUBLE)) AS BIGINT) END AS all_dwellings,
       CASE WHEN regexp_full_match(trim(floor_area), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(floor_area) AS DOUBLE) END AS floor_area_000sqm,
       CASE WHEN regexp_full_match(trim(value), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS value_million_nzd
FROM raw_consents
),
stg_building_consents AS (
SELECT consent_year,
       CAST(sum(houses) AS BIGINT) AS houses,
       CAST(sum(apartments) AS BIGINT) AS apartments,
       CAST(sum(retirement_units) AS BIGINT) AS retirement_units,
       CAST(sum(townhouses) AS BIGINT) AS townhouses,
       CAST(sum(all_dwellings) AS BIGINT) AS all_dwellings,
       sum(floor_area_000sqm) AS floor_area_000sqm,
       sum(value_million_nzd) AS value_million_nzd
FROM lenient
WHERE consent_year BETWEEN 2001 AND 2099
GROUP BY consent_year
)
SELECT l.year, l.listings, c.all_dwellings, c.all_dwellings - l.listings AS supply_gap
FROM (SELECT CAST(year(CAST(timezone('UTC', fetched_at) AS DATE)) AS INTEGER) AS year, count(DISTINCT listing_id) AS listings
      FROM listing_snapshots GROUP BY 1) l
LEFT JOIN stg_building_consents c ON l.year = c.consent_year
)
SELECT CAST(year(p.month) * 100 + month(p.month) AS INTEGER) AS date_id, p.region, p.avg_asking_price, p.one_year_special_rate AS one_year_rate,
       g.all_dwellings AS consents_issued, p.price_affordability_index AS affordability_index, g.supply_gap
FROM prices p
LEFT JOIN gaps g ON g.year = year(p.month)
