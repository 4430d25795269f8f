SELECT listing_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
       count(DISTINCT fetched_at) AS fetches,
       arg_max_null(region, k) AS region, arg_max_null(suburb, k) AS suburb, arg_max_null(property_type, k) AS property_type,
       arg_max_null(bedrooms, k) AS bedrooms, arg_max_null(asking_price, k) AS asking_price, arg_max_null(status, k) AS status
FROM (SELECT *, (fetched_at, asking_price IS NOT NULL, -coalesce(asking_price, 0), region IS NOT NULL, coalesce(region, ''), suburb IS NOT NULL, coalesce(suburb, ''), property_type IS NOT NULL, coalesce(property_type, ''), bedrooms IS NOT NULL, coalesce(bedrooms, -1), status IS NOT NULL, coalesce(status, '')) AS k FROM listing_snapshots)
GROUP BY listing_id
