WITH stg_listings AS (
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
listings AS (
SELECT listing_id, arg_min(region, fetched_at) AS region, date_trunc('week', min(fetched_at)) AS first_week,
       date_trunc('week', coalesce(min(fetched_at) FILTER (status = 'sold'), max(fetched_at))) AS last_week,
       coalesce(bool_or(status = 'sold'), false) AS sold
FROM stg_listings
GROUP BY listing_id
),
times AS (
SELECT region, sold, CAST(date_diff('day', CAST(first_week AS DATE), CAST(last_week AS DATE)) / 7 AS INTEGER) AS week FROM listings
),
weeks AS (
SELECT w.region, w.week, count(*) AS at_risk, count(*) FILTER (t.week = w.week AND t.sold) AS sold
FROM (SELECT DISTINCT region, week FROM times) w
JOIN times t ON t.region = w.region AND t.week >= w.week
GROUP BY w.region, w.week
)
SELECT a.region, a.week, a.at_risk, a.sold, product(1 - b.sold / b.at_risk) AS unsold_share
FROM weeks a
JOIN weeks b ON b.region = a.region AND b.week <= a.week
GROUP BY a.region, a.week, a.at_risk, a.sold
