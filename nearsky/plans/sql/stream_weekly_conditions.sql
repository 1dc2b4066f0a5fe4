SELECT date_trunc('week', obs_day)::DATE AS week_start, conditions, count(*) AS station_days,
       avg(mid_temp) AS mean_temperature
FROM $newest_messages
GROUP BY ALL
