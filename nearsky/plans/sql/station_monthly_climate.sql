WITH days AS (
    SELECT *, date_trunc('month', obs_day)::DATE AS month_start,
           count(*) OVER (PARTITION BY station, month_start, conditions) AS label_days
    FROM $daily_records
)
SELECT station, month_start, count(*) AS day_count, avg(mid_temp) AS mean_temperature,
       avg(pressure_9am) AS mean_pressure, avg(humidity_9am) AS mean_humidity, min(min_temp) AS lowest_temp,
       max(max_temp) AS highest_temp, sum(rainfall) AS total_rainfall,
       count(*) FILTER (conditions = 'Rainy') AS rainy_days,
       first(conditions ORDER BY label_days DESC, conditions) AS usual_conditions
FROM days
GROUP BY ALL
