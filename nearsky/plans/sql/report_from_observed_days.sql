WITH days AS (
    SELECT *, row_number() OVER (PARTITION BY station ORDER BY obs_day) - 1 AS day_no,
           count(*) OVER (PARTITION BY station)::INTEGER AS observed_days
    FROM $daily_records WHERE year(obs_day) = 2016
)
SELECT place_id, station, observed_days, days.obs_day, conditions, temperature, pressure, humidity
FROM $assigned_places JOIN days USING (station)
WHERE day_no = floor(draw * observed_days)
