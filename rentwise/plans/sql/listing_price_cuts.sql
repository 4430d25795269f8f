WITH fetches AS (
SELECT listing_id, fetched_at, min(region) AS region, min(asking_price) AS price
FROM (SELECT DISTINCT * FROM listing_snapshots)
GROUP BY listing_id, fetched_at
), steps AS (
SELECT *, lag(price) OVER (PARTITION BY listing_id ORDER BY fetched_at) AS prev_price FROM fetches
), monthly AS (
SELECT region, CAST(date_trunc('month', CAST(timezone('UTC', fetched_at) AS DATE)) AS DATE) AS month,
       count(DISTINCT listing_id) AS listings,
       count(DISTINCT CASE WHEN price < prev_price THEN listing_id END) AS price_cuts,
       avg(CASE WHEN price < prev_price THEN (prev_price - price) / prev_price * 100 END) AS avg_cut_pct
FROM steps GROUP BY 1, 2
)
SELECT region, month, listings, price_cuts, price_cuts / listings AS cut_share, avg_cut_pct FROM monthly
