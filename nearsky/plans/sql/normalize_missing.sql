SELECT record_id, measure, raw_text FROM $measure_values WHERE reading IS NULL
