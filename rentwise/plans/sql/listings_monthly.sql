SELECT region, CAST(date_trunc('month', CAST(timezone('UTC', fetched_at) AS DATE)) AS DATE) AS month,
       count(DISTINCT listing_id) AS listings,
       count(*) AS snapshots,
       avg(asking_price) AS avg_asking_price,
       avg(CAST(date_diff('day', CAST(timezone('UTC', listed_at) AS DATE), CAST(timezone('UTC', fetched_at) AS DATE)) AS DOUBLE)) AS avg_days_on_market
FROM (SELECT DISTINCT * FROM listing_snapshots)
GROUP BY 1, 2
