SELECT place_id, station, obs_day, CASE WHEN o.record_id IS NULL THEN 'added' ELSE 'changed' END AS change_kind,
       n.conditions, n.temperature, n.pressure, n.humidity,
       o.conditions AS old_conditions, o.temperature AS old_temperature
FROM $assigned_places JOIN $merged_records n USING (station, obs_day) LEFT JOIN $daily_records o USING (station, obs_day)
WHERE (n.conditions, n.temperature, n.pressure, n.humidity)
      IS DISTINCT FROM (o.conditions, o.temperature, o.pressure, o.humidity)
