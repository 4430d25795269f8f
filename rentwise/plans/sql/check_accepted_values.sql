SELECT 'raw_mortgage_rates' AS table_name, 'term' AS column_name, term AS value, count(*) AS row_count FROM raw_mortgage_rates WHERE term IS NOT NULL AND term NOT IN ('Floating', '6 months', '1 year', '18 months', '2 years', '3 years', '4 years', '5 years') GROUP BY term
UNION ALL
SELECT 'raw_mortgage_rates' AS table_name, 'series' AS column_name, series AS value, count(*) AS row_count FROM raw_mortgage_rates WHERE series IS NOT NULL AND series NOT IN ('mortgage_special_rates', 'mortgage_standard_rates', 'mortgage_weighted_avg') GROUP BY series
UNION ALL
SELECT 'listing_snapshots' AS table_name, 'status' AS column_name, status AS value, count(*) AS row_count FROM listing_snapshots WHERE status IS NOT NULL AND status NOT IN ('active', 'under_offer', 'sold', 'withdrawn') GROUP BY status
UNION ALL
SELECT 'listing_snapshots' AS table_name, 'property_type' AS column_name, property_type AS value, count(*) AS row_count FROM listing_snapshots WHERE property_type IS NOT NULL AND property_type NOT IN ('House', 'Apartment', 'Townhouse', 'Unit', 'Section') GROUP BY property_type
UNION ALL
SELECT 'ingest_requests' AS table_name, 'source' AS column_name, source AS value, count(*) AS row_count FROM ingest_requests WHERE source IS NOT NULL AND source NOT IN ('building_consents', 'hud_rental_index', 'mortgage_special_rates', 'mortgage_standard_rates', 'mortgage_weighted_avg') GROUP BY source
