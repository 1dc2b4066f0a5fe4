SELECT measure, raw_text, count(*) AS records, reading FROM $measure_values GROUP BY ALL
