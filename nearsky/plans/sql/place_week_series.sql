SELECT place_id, day_no, p.station, p.obs_day + day_no AS obs_day, record_id IS NOT NULL AS observed,
       conditions, temperature, pressure, humidity
FROM (SELECT *, unnest(range(7))::INTEGER AS day_no FROM $assigned_places) p
LEFT JOIN $daily_records d ON d.station = p.station AND d.obs_day = p.obs_day + day_no
