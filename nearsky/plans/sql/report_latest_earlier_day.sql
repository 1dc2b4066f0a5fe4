SELECT place_id, p.station, p.obs_day AS drawn_day, d.obs_day, (p.obs_day - d.obs_day)::INTEGER AS days_stale,
       conditions, temperature, pressure, humidity
FROM $assigned_places p ASOF LEFT JOIN $daily_records d ON p.station = d.station AND p.obs_day >= d.obs_day
