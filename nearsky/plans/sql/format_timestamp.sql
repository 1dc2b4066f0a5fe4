SELECT place_id, drawn_day AS obs_day,
       drawn_day || 'T00:00:00.000+'
           || CASE WHEN drawn_day BETWEEN '2016-04-04' AND '2016-10-02' THEN '10:00' ELSE '11:00' END AS local_time
FROM $assign_random_date
