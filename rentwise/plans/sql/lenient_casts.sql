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
