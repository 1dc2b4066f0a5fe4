SELECT station, measure, count(*) AS records, count(reading) AS numbers,
       count(*) FILTER (raw_text = 'NA') AS na_values, count(*) FILTER (coalesce(raw_text, '') = '') AS blanks,
       count(*) FILTER (reading IS NULL AND raw_text NOT IN ('NA', '')) AS junk,
       min(reading) AS lowest, max(reading) AS highest
FROM $measure_values
GROUP BY ALL
