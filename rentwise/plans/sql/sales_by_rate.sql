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
monthly_rate AS (
SELECT CAST(date_trunc('month', rate_date) AS DATE) AS month, avg(one_year_special_rate) AS one_year_special_rate
FROM one_year_special_rates GROUP BY 1
),
stg_listings AS (
SELECT listing_id, fetched_at, min(region) AS region, min(district) AS district, min(suburb) AS suburb,
       min(property_type) AS property_type, min(bedrooms) AS bedrooms, min(asking_price) AS asking_price,
       min(listed_at) AS listed_at, min(status) AS status
FROM (
SELECT listing_id, fetched_at, upper(trim(region)) AS region, upper(trim(district)) AS district, upper(trim(suburb)) AS suburb,
       CASE lower(trim(property_type)) WHEN 'house' THEN 'House' WHEN 'apartment' THEN 'Apartment' WHEN 'townhouse' THEN 'Townhouse'
            WHEN 'unit' THEN 'Unit' WHEN 'section' THEN 'Section' ELSE property_type END AS property_type,
       bedrooms, CASE WHEN NOT isnan(asking_price) THEN asking_price END AS asking_price, listed_at, status
FROM listing_snapshots
)
GROUP BY listing_id, fetched_at
),
homes AS (
SELECT arg_min(region, fetched_at) AS region, CAST(min(fetched_at) AS DATE) AS first_day,
       CAST(coalesce(min(fetched_at) FILTER (status = 'sold'), max(fetched_at)) AS DATE) AS last_day,
       coalesce(bool_or(status = 'sold'), false) AS sold
FROM stg_listings
GROUP BY listing_id
),
days AS (
SELECT region, unnest(generate_series(first_day, last_day, INTERVAL 1 DAY)) AS day, last_day, sold FROM homes
)
SELECT d.region, floor(round(r.one_year_special_rate, 4) * 2) / 2 AS rate_from, count(*) AS days_on_market,
       count(*) FILTER (d.sold AND d.day = d.last_day) AS sales,
       count(*) FILTER (d.sold AND d.day = d.last_day) * 1000 / count(*) AS sales_per_1000_days
FROM days d
LEFT JOIN monthly_rate r ON r.month = date_trunc('month', d.day)
GROUP BY 1, 2
