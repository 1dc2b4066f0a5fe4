-- The relation `raw`, typed, labelled and filled with defaults.
WITH typed AS (
    SELECT * EXCLUDE (min_temp, max_temp, rainfall, sunshine, wind_gust_speed, humidity_9am, pressure_9am),
           CASE WHEN regexp_matches(obs_date, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND obs_date NOT LIKE '0000%'
                THEN TRY_CAST(left(obs_date, 10) AS DATE) END AS obs_day,
           [CASE WHEN regexp_full_match(t, ' *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *')
                  AND isfinite(TRY_CAST(t AS DOUBLE)) THEN TRY_CAST(t AS DOUBLE) + 0e0 END
            FOR t IN [min_temp, max_temp, rainfall, sunshine, wind_gust_speed, humidity_9am, pressure_9am]] AS n
    FROM raw
), named AS (
    SELECT * EXCLUDE (n), n[1] AS min_temp, n[2] AS max_temp, n[3] AS rainfall, n[4] AS sunshine,
           n[5] AS wind_gust_speed, n[6] AS humidity_9am, n[7] AS pressure_9am
    FROM typed
), ruled AS (
    SELECT *,
           round((min_temp::FLOAT + max_temp::FLOAT)::DOUBLE * 5) / 10 + 0e0 AS mid_temp,
           CASE WHEN rain_today = 'Yes' THEN 1
                WHEN rainfall > 20 THEN 2
                WHEN wind_gust_speed >= 51 THEN 3
                WHEN pressure_9am < 100 THEN 4
                WHEN humidity_9am > 85 THEN 5
                WHEN sunshine < 5 THEN 6
                WHEN sunshine > 5 AND sunshine < 10 THEN 7
                WHEN sunshine > 10 THEN 8 END AS rule_no
    FROM named
)
SELECT *,
       coalesce(['Rainy', 'Rainy', 'Windy', 'Windy', 'Humid', 'Cloudy', 'Partial Cloudy', 'Sunny'][rule_no],
                'Clear Sky') AS conditions,
       coalesce(mid_temp, 20) AS temperature,
       coalesce(pressure_9am, 1001) AS pressure,
       coalesce(humidity_9am, 55) AS humidity
FROM ruled
