SELECT (drawn_day - DATE '2016-01-01')::INTEGER AS offset_days, drawn_day AS obs_day, count(*) AS place_count
FROM $assign_random_date
GROUP BY ALL
