SELECT *, duplicated_keys = 0 AS passed FROM (
SELECT 'landed_files' AS table_name, 'path' AS key_columns, count(*) AS duplicated_keys, CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicated_rows FROM (SELECT count(*) AS n FROM landed_files WHERE path IS NOT NULL GROUP BY path HAVING count(*) > 1)
UNION ALL
SELECT 'ingest_requests' AS table_name, 'request_id' AS key_columns, count(*) AS duplicated_keys, CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicated_rows FROM (SELECT count(*) AS n FROM ingest_requests WHERE request_id IS NOT NULL GROUP BY request_id HAVING count(*) > 1)
UNION ALL
SELECT 'raw_consents' AS table_name, 'period' AS key_columns, count(*) AS duplicated_keys, CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicated_rows FROM (SELECT count(*) AS n FROM raw_consents WHERE period IS NOT NULL GROUP BY period HAVING count(*) > 1)
UNION ALL
SELECT 'raw_rental_index' AS table_name, 'region,period' AS key_columns, count(*) AS duplicated_keys, CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicated_rows FROM (SELECT count(*) AS n FROM raw_rental_index WHERE region IS NOT NULL AND period IS NOT NULL GROUP BY region, period HAVING count(*) > 1)
UNION ALL
SELECT 'raw_mortgage_rates' AS table_name, 'date,term,series' AS key_columns, count(*) AS duplicated_keys, CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicated_rows FROM (SELECT count(*) AS n FROM raw_mortgage_rates WHERE date IS NOT NULL AND term IS NOT NULL AND series IS NOT NULL GROUP BY date, term, series HAVING count(*) > 1)
UNION ALL
SELECT 'listing_snapshots' AS table_name, 'listing_id,fetched_at' AS key_columns, count(*) AS duplicated_keys, CAST(coalesce(sum(n), 0) AS BIGINT) AS duplicated_rows FROM (SELECT count(*) AS n FROM listing_snapshots WHERE listing_id IS NOT NULL AND fetched_at IS NOT NULL GROUP BY listing_id, fetched_at HAVING count(*) > 1)
)
