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
homes AS (
SELECT CAST(date_trunc('month', fetched_at) AS DATE) AS month, region, district, suburb, asking_price, status
FROM stg_listings
QUALIFY row_number() OVER (PARTITION BY listing_id, date_trunc('month', fetched_at) ORDER BY fetched_at DESC) = 1
)
SELECT month, CASE grouping(region, district, suburb) WHEN 7 THEN 'all' WHEN 3 THEN 'region' WHEN 1 THEN 'district' ELSE 'suburb' END AS level,
       region, district, suburb, count(*) AS listings, count(*) FILTER (status = 'sold') AS sold, avg(asking_price) AS avg_asking_price
FROM homes
GROUP BY GROUPING SETS ((month), (month, region), (month, region, district), (month, region, district, suburb))
