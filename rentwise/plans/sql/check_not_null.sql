SELECT *, null_rows = 0 AS passed FROM (
SELECT 'landed_files' AS table_name, 'path' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "path" IS NULL) AS BIGINT) AS null_rows FROM landed_files
UNION ALL
SELECT 'landed_files' AS table_name, 'modification_time' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "modification_time" IS NULL) AS BIGINT) AS null_rows FROM landed_files
UNION ALL
SELECT 'landed_files' AS table_name, 'length' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "length" IS NULL) AS BIGINT) AS null_rows FROM landed_files
UNION ALL
SELECT 'landed_files' AS table_name, 'content' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "content" IS NULL) AS BIGINT) AS null_rows FROM landed_files
UNION ALL
SELECT 'ingest_requests' AS table_name, 'request_id' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "request_id" IS NULL) AS BIGINT) AS null_rows FROM ingest_requests
UNION ALL
SELECT 'ingest_requests' AS table_name, 'landing_dir' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "landing_dir" IS NULL) AS BIGINT) AS null_rows FROM ingest_requests
UNION ALL
SELECT 'ingest_requests' AS table_name, 'source' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "source" IS NULL) AS BIGINT) AS null_rows FROM ingest_requests
UNION ALL
SELECT 'ingest_requests' AS table_name, 'as_of' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "as_of" IS NULL) AS BIGINT) AS null_rows FROM ingest_requests
UNION ALL
SELECT 'ingest_requests' AS table_name, 'requested_at' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "requested_at" IS NULL) AS BIGINT) AS null_rows FROM ingest_requests
UNION ALL
SELECT 'raw_consents' AS table_name, 'period' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "period" IS NULL) AS BIGINT) AS null_rows FROM raw_consents
UNION ALL
SELECT 'raw_consents' AS table_name, 'houses' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "houses" IS NULL) AS BIGINT) AS null_rows FROM raw_consents
UNION ALL
SELECT 'raw_consents' AS table_name, 'apartments' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "apartments" IS NULL) AS BIGINT) AS null_rows FROM raw_consents
UNION ALL
SELECT 'raw_consents' AS table_name, 'retirement_units' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "retirement_units" IS NULL) AS BIGINT) AS null_rows FROM raw_consents
UNION ALL
SELECT 'raw_consents' AS table_name, 'townhouses' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "townhouses" IS NULL) AS BIGINT) AS null_rows FROM raw_consents
UNION ALL
SELECT 'raw_consents' AS table_name, 'all_dwellings' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "all_dwellings" IS NULL) AS BIGINT) AS null_rows FROM raw_consents
UNION ALL
SELECT 'raw_consents' AS table_name, 'floor_area' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "floor_area" IS NULL) AS BIGINT) AS null_rows FROM raw_consents
UNION ALL
SELECT 'raw_consents' AS table_name, 'value' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "value" IS NULL) AS BIGINT) AS null_rows FROM raw_consents
UNION ALL
SELECT 'raw_rental_index' AS table_name, 'region' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "region" IS NULL) AS BIGINT) AS null_rows FROM raw_rental_index
UNION ALL
SELECT 'raw_rental_index' AS table_name, 'annual_change' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "annual_change" IS NULL) AS BIGINT) AS null_rows FROM raw_rental_index
UNION ALL
SELECT 'raw_rental_index' AS table_name, 'period' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "period" IS NULL) AS BIGINT) AS null_rows FROM raw_rental_index
UNION ALL
SELECT 'raw_rental_index' AS table_name, 'rental_price_index' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "rental_price_index" IS NULL) AS BIGINT) AS null_rows FROM raw_rental_index
UNION ALL
SELECT 'raw_mortgage_rates' AS table_name, 'date' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "date" IS NULL) AS BIGINT) AS null_rows FROM raw_mortgage_rates
UNION ALL
SELECT 'raw_mortgage_rates' AS table_name, 'term' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "term" IS NULL) AS BIGINT) AS null_rows FROM raw_mortgage_rates
UNION ALL
SELECT 'raw_mortgage_rates' AS table_name, 'rate_pct' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "rate_pct" IS NULL) AS BIGINT) AS null_rows FROM raw_mortgage_rates
UNION ALL
SELECT 'raw_mortgage_rates' AS table_name, 'series' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "series" IS NULL) AS BIGINT) AS null_rows FROM raw_mortgage_rates
UNION ALL
SELECT 'listing_snapshots' AS table_name, 'listing_id' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "listing_id" IS NULL) AS BIGINT) AS null_rows FROM listing_snapshots
UNION ALL
SELECT 'listing_snapshots' AS table_name, 'fetched_at' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "fetched_at" IS NULL) AS BIGINT) AS null_rows FROM listing_snapshots
UNION ALL
SELECT 'listing_snapshots' AS table_name, 'region' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "region" IS NULL) AS BIGINT) AS null_rows FROM listing_snapshots
UNION ALL
SELECT 'listing_snapshots' AS table_name, 'district' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "district" IS NULL) AS BIGINT) AS null_rows FROM listing_snapshots
UNION ALL
SELECT 'listing_snapshots' AS table_name, 'suburb' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "suburb" IS NULL) AS BIGINT) AS null_rows FROM listing_snapshots
UNION ALL
SELECT 'listing_snapshots' AS table_name, 'property_type' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "property_type" IS NULL) AS BIGINT) AS null_rows FROM listing_snapshots
UNION ALL
SELECT 'listing_snapshots' AS table_name, 'bedrooms' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "bedrooms" IS NULL) AS BIGINT) AS null_rows FROM listing_snapshots
UNION ALL
SELECT 'listing_snapshots' AS table_name, 'asking_price' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "asking_price" IS NULL) AS BIGINT) AS null_rows FROM listing_snapshots
UNION ALL
SELECT 'listing_snapshots' AS table_name, 'price_display' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "price_display" IS NULL) AS BIGINT) AS null_rows FROM listing_snapshots
UNION ALL
SELECT 'listing_snapshots' AS table_name, 'listed_at' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "listed_at" IS NULL) AS BIGINT) AS null_rows FROM listing_snapshots
UNION ALL
SELECT 'listing_snapshots' AS table_name, 'status' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "status" IS NULL) AS BIGINT) AS null_rows FROM listing_snapshots
UNION ALL
SELECT 'listing_snapshots' AS table_name, 'title' AS column_name, count(*) AS row_count, CAST(count(*) FILTER (WHERE "title" IS NULL) AS BIGINT) AS null_rows FROM listing_snapshots
)
