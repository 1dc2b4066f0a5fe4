SELECT record_id, CASE rain_today WHEN 'Yes' THEN true WHEN 'No' THEN false END AS rule_1, rainfall > 20 AS rule_2,
       wind_gust_speed >= 51 AS rule_3, pressure_9am < 100 AS rule_4, humidity_9am > 85 AS rule_5,
       sunshine < 5 AS rule_6, sunshine > 5 AND sunshine < 10 AS rule_7, sunshine > 10 AS rule_8
FROM $labelled_observations
