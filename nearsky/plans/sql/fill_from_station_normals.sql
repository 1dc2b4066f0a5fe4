SELECT station, obs_day,
       coalesce(mid_temp, avg(mid_temp) OVER season, 20) AS temperature,
       coalesce(pressure_9am, avg(pressure_9am) OVER season, 1001) AS pressure,
       coalesce(humidity_9am, avg(humidity_9am) OVER season, 55) AS humidity,
       CASE WHEN mid_temp IS NOT NULL THEN 'observed'
            WHEN count(mid_temp) OVER season > 0 THEN 'normal' ELSE 'default' END AS temperature_source,
       CASE WHEN pressure_9am IS NOT NULL THEN 'observed'
            WHEN count(pressure_9am) OVER season > 0 THEN 'normal' ELSE 'default' END AS pressure_source,
       CASE WHEN humidity_9am IS NOT NULL THEN 'observed'
            WHEN count(humidity_9am) OVER season > 0 THEN 'normal' ELSE 'default' END AS humidity_source
FROM $daily_records
WINDOW season AS (PARTITION BY station, month(obs_day))
