WITH starts AS (
    SELECT station, obs_day, conditions,
           (lag(obs_day) OVER days = obs_day - 1 AND lag(conditions) OVER days = conditions) IS NOT TRUE AS is_start
    FROM $daily_records
    WINDOW days AS (PARTITION BY station ORDER BY obs_day)
), spells AS (
    SELECT *, max(obs_day) FILTER (is_start) OVER (PARTITION BY station ORDER BY obs_day) AS spell_start FROM starts
)
SELECT station, spell_start, max(obs_day) AS spell_end, conditions, count(*)::INTEGER AS spell_days
FROM spells
GROUP BY ALL
