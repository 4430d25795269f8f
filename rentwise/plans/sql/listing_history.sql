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
steps AS (
SELECT *, CASE WHEN row_number() OVER w > 1 AND asking_price IS NOT DISTINCT FROM lag(asking_price) OVER w
                    AND status IS NOT DISTINCT FROM lag(status) OVER w THEN 0 ELSE 1 END AS begins
FROM stg_listings
WINDOW w AS (PARTITION BY listing_id ORDER BY fetched_at)
),
numbered AS (
SELECT *, sum(begins) OVER (PARTITION BY listing_id ORDER BY fetched_at) AS period
FROM steps
),
periods AS (
SELECT listing_id, min(fetched_at) AS valid_from, min(asking_price) AS asking_price, min(status) AS status, count(*) AS fetches
FROM numbered
GROUP BY listing_id, period
)
SELECT listing_id, valid_from, lead(valid_from) OVER (PARTITION BY listing_id ORDER BY valid_from) AS valid_to, asking_price, status, fetches
FROM periods
