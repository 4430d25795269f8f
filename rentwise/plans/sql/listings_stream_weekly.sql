WITH d AS (SELECT DISTINCT * FROM listing_snapshots),
f AS (SELECT listing_id, min(fetched_at) AS first_seen FROM listing_snapshots GROUP BY listing_id)
SELECT d.region, CAST(date_trunc('week', timezone('UTC', d.fetched_at)) AS DATE) AS week_start,
       count(DISTINCT d.listing_id) AS listings,
       count(DISTINCT CASE WHEN CAST(date_trunc('week', timezone('UTC', f.first_seen)) AS DATE) = CAST(date_trunc('week', timezone('UTC', d.fetched_at)) AS DATE) THEN d.listing_id END) AS new_listings,
       avg(d.asking_price) AS avg_asking_price
FROM d JOIN f ON d.listing_id = f.listing_id
GROUP BY 1, 2
