WITH placed AS (
    SELECT
        *,
        TRY_CAST(
            digits[least(list_position(header, 'state'), list_position(header, 'county'))] AS BIGINT
        )
            AS place
    FROM {{census_rows}}
), long AS (
    SELECT *, unnest(header) AS variable, generate_subscripts(header, 1) AS column_no
    FROM placed WHERE place IS NOT NULL
), typed AS (
    SELECT
        *,
        TRY_CAST(
            regexp_extract(cells[column_no], '^ *([+-]?[0-9]+(\.[0-9]{1,6})?) *$', 1)
                AS DECIMAL(24, 6)
        ) AS figure
    FROM long WHERE variable NOT IN ('NAME', 'state', 'county')
)
SELECT place AS geo_id, timeperiod, variable, if(figure >= 0, figure, NULL) AS value, payload_id
FROM typed
QUALIFY row_number() OVER (
    PARTITION BY place, timeperiod, variable ORDER BY payload_id, row_no, column_no
) = 1
