SELECT grouping(state_code) = 1 AS is_total, state_code, count(*) AS line_count,
       count(DISTINCT (station, obs_day)) AS station_days, count(DISTINCT (latitude, longitude)) AS positions
FROM $full_report_rows
GROUP BY ROLLUP (state_code)
