SELECT station, obs_day + 1 AS gap_start, lead(obs_day) OVER (PARTITION BY station ORDER BY obs_day) - 1 AS gap_end,
       (gap_end - obs_day)::INTEGER AS gap_days
FROM $daily_records
QUALIFY gap_days > 0
