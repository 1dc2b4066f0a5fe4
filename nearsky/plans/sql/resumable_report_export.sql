SELECT date_trunc('month', obs_day)::DATE AS month_start, count(*) AS line_count,
       count(DISTINCT place_id) AS place_count, count(DISTINCT station) AS station_count
FROM $place_report_all
GROUP BY ALL
