-- Every census row after its header, as cells and as typed columns.
WITH numbered AS (
    SELECT
        payload_id, request_year AS timeperiod, run_at, fetched_at, lists[1] AS header,
        (generate_subscripts(lists, 1) - 1)::INT AS row_no, unnest(lists) AS cells
    FROM {{census_lists}}
), typed AS (
    SELECT
        *,
        list_transform(cells, lambda cell: regexp_extract(cell, '^ *([+-]?[0-9]+) *$', 1))
            AS digits,
        cells[1] AS geoname,
        TRY_CAST(digits[2] AS INT) AS civ_labor_force_total,
        TRY_CAST(digits[3] AS INT) AS armed_forces,
        TRY_CAST(digits[4] AS INT) AS civ_employed,
        TRY_CAST(digits[5] AS INT) AS median_household_income,
        TRY_CAST(digits[6] AS INT) AS total_population,
        TRY_CAST(digits[7] AS INT) AS over16_population,
        TRY_CAST(digits[8] AS BIGINT) AS geo_id
    FROM numbered WHERE row_no > 0
)
SELECT
    *,
    list_count([
        civ_labor_force_total, armed_forces, civ_employed, median_household_income,
        total_population, over16_population, geo_id
    ]) = 7 AS readable
FROM typed
