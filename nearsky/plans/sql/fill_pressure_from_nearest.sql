WITH daily AS $daily_records,
lacking AS (
    SELECT station, obs_day FROM daily WHERE pressure_9am IS NULL AND station IN (SELECT station FROM $usable_stations)
), best AS (
    SELECT l.*, other, distance, pressure_9am
    FROM lacking l JOIN $station_distances ON origin = l.station
    JOIN daily d ON d.station = other AND d.obs_day = l.obs_day AND pressure_9am IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY l.station, l.obs_day ORDER BY distance, other) = 1
)
SELECT station, obs_day, other AS donor, distance, coalesce(pressure_9am, 1001) AS pressure
FROM lacking LEFT JOIN best USING (station, obs_day)
