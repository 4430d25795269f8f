WITH r AS (
SELECT 'raw_consents' AS table_name,
       CASE WHEN y IS NULL THEN 'year_unreadable' WHEN y NOT BETWEEN 2001 AND 2099 THEN 'year_out_of_range' END AS reason
FROM (SELECT CASE WHEN regexp_full_match(trim(period), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(round(TRY_CAST(trim(period) AS DOUBLE)) AS INTEGER) END AS y FROM raw_consents)
UNION ALL
SELECT 'raw_rental_index',
       CASE WHEN region IS NULL THEN 'null_region' WHEN period IS NULL THEN 'null_period'
            WHEN rental_price_index IS NULL THEN 'null_index' END
FROM raw_rental_index
UNION ALL
SELECT 'raw_mortgage_rates',
       CASE WHEN date IS NULL THEN 'null_date' WHEN rate_pct IS NULL THEN 'null_rate'
            WHEN term IS NULL THEN 'null_term' WHEN term NOT IN ('Floating', '6 months', '1 year', '18 months', '2 years', '3 years', '4 years', '5 years') THEN 'term_not_allowed' END
FROM raw_mortgage_rates
)
SELECT table_name, reason, count(*) AS row_count FROM r WHERE reason IS NOT NULL GROUP BY table_name, reason
