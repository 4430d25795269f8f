WITH lenient AS (
SELECT period,
       CASE WHEN regexp_full_match(trim(period), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(round(TRY_CAST(trim(period) AS DOUBLE)) AS INTEGER) END AS consent_year,
       CASE WHEN regexp_full_match(trim(houses), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(round(TRY_CAST(trim(houses) AS DOUBLE)) AS BIGINT) END AS houses,
       CASE WHEN regexp_full_match(trim(apartments), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(round(TRY_CAST(trim(apartments) AS DOUBLE)) AS BIGINT) END AS apartments,
       CASE WHEN regexp_full_match(trim(retirement_units), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(round(TRY_CAST(trim(retirement_units) AS DOUBLE)) AS BIGINT) END AS retirement_units,
       CASE WHEN regexp_full_match(trim(townhouses), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(round(TRY_CAST(trim(townhouses) AS DOUBLE)) AS BIGINT) END AS townhouses,
       CASE WHEN regexp_full_match(trim(all_dwellings), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(round(TRY_CAST(trim(all_dwellings) AS DOUBLE)) AS BIGINT) END AS all_dwellings,
       CASE WHEN regexp_full_match(trim(floor_area), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(floor_area) AS DOUBLE) END AS floor_area_000sqm,
       CASE WHEN regexp_full_match(trim(value), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(value) AS DOUBLE) END AS value_million_nzd
FROM raw_consents
),
stg_building_consents AS (
SELECT consent_year,
       CAST(sum(houses) AS BIGINT) AS houses,
       CAST(sum(apartments) AS BIGINT) AS apartments,
       CAST(sum(retirement_units) AS BIGINT) AS retirement_units,
       CAST(sum(townhouses) AS BIGINT) AS townhouses,
       CAST(sum(all_dwellings) AS BIGINT) AS all_dwellings,
       sum(floor_area_000sqm) AS floor_area_000sqm,
       sum(value_million_nzd) AS value_million_nzd
FROM lenient
WHERE consent_year BETWEEN 2001 AND 2099
GROUP BY consent_year
),
stg_hud_rental AS (
SELECT upper(trim(region)) AS region,
       period,
       CASE WHEN lower(CAST(rental_price_index AS VARCHAR)) = 'nan' THEN NULL ELSE rental_price_index END AS rental_price_index,
       CASE WHEN regexp_full_match(trim(annual_change), '[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?') THEN TRY_CAST(trim(annual_change) AS DOUBLE) END AS annual_change_pct
FROM raw_rental_index
WHERE region IS NOT NULL AND period IS NOT NULL AND rental_price_index IS NOT NULL
)
SELECT r.region, r.period, r.rental_price_index, c.consent_year,
       c.all_dwellings AS annual_consents_all_dwellings,
       c.houses AS annual_consents_houses,
       c.apartments AS annual_consents_apartments,
       c.townhouses AS annual_consents_townhouses
FROM stg_hud_rental r
LEFT JOIN stg_building_consents c ON year(r.period) = c.consent_year
