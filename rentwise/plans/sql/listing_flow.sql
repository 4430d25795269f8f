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
present AS (
SELECT region, listing_id, CAST(date_trunc('month', fetched_at) AS DATE) AS month,
       coalesce(bool_or(status = 'sold'), false) AS sold, coalesce(bool_or(status = 'withdrawn'), false) AS withdrawn
FROM stg_listings
GROUP BY ALL
),
months AS (
SELECT region, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
FROM present
GROUP BY region
),
known AS (
SELECT m.region, m.month, p.listing_id,
       bool_or(p.month = m.month) AS here,
       bool_or(p.month = m.month - INTERVAL 1 MONTH) AS before,
       bool_or(p.month < m.month) AS earlier,
       bool_or(p.month = m.month - INTERVAL 1 MONTH AND p.sold) AS sold,
       bool_or(p.month = m.month - INTERVAL 1 MONTH AND p.withdrawn) AS withdrawn
FROM months m
JOIN present p ON p.region = m.region AND p.month <= m.month
GROUP BY ALL
)
SELECT region, month,
       count(*) FILTER (before) AS opening,
       count(*) FILTER (here AND NOT earlier) AS new_listings,
       count(*) FILTER (here AND earlier AND NOT before) AS returned,
       count(*) FILTER (before AND NOT here AND sold) AS sold,
       count(*) FILTER (before AND NOT here AND NOT sold AND withdrawn) AS withdrawn,
       count(*) FILTER (before AND NOT here AND NOT sold AND NOT withdrawn) AS lapsed,
       count(*) FILTER (here) AS closing
FROM known
GROUP BY region, month
