WITH daily AS $daily_records,
known AS (
    SELECT * FROM (
        SELECT station, obs_day, unnest([1, 2, 3]) AS kind, unnest([mid_temp, pressure_9am, humidity_9am]) AS v FROM daily
    ) WHERE v IS NOT NULL
), wanted AS (
    SELECT *, unnest([1, 2, 3]) AS kind
    FROM (SELECT station, DATE '2016-01-01' + unnest(range(366))::INTEGER AS obs_day
          FROM (SELECT DISTINCT station FROM daily))
), filled AS (
    SELECT w.*, coalesce(a.v + (b.v - a.v) * (w.obs_day - a.obs_day) / (b.obs_day - a.obs_day), a.v, b.v) AS v
    FROM wanted w
    ASOF LEFT JOIN known a ON w.station = a.station AND w.kind = a.kind AND w.obs_day >= a.obs_day
    ASOF LEFT JOIN known b ON w.station = b.station AND w.kind = b.kind AND w.obs_day < b.obs_day
)
SELECT station, obs_day, count(record_id) > 0 AS observed, coalesce(max(v) FILTER (kind = 1), 20) AS temperature,
       coalesce(max(v) FILTER (kind = 2), 1001) AS pressure, coalesce(max(v) FILTER (kind = 3), 55) AS humidity
FROM filled LEFT JOIN daily USING (station, obs_day)
GROUP BY station, obs_day
