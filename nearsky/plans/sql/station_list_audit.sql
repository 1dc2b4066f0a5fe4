WITH listed AS (
    SELECT station, count(*) AS n,
           count(DISTINCT (latitude, longitude)) FILTER (abs(latitude) <= 90 AND abs(longitude) <= 180) AS different
    FROM stations GROUP BY ALL
), coded AS (
    SELECT station, count(*) AS n, count(DISTINCT code) AS different,
           bool_or(EXISTS (SELECT 1 FROM station_codes o WHERE o.code = c.code AND o.station <> c.station)) AS shared
    FROM station_codes c GROUP BY station
), reporting AS (SELECT station, count(*) AS n FROM observations GROUP BY ALL)
SELECT station, coalesce(listed.n, 0) AS station_rows, coalesce(coded.n, 0) AS code_rows,
       coalesce(reporting.n, 0) AS records, coalesce(listed.different, 0) AS points,
       coalesce(coded.different, 0) AS codes, coalesce(shared, false) AS shares_code,
       CASE WHEN station_rows = 0 THEN 'unlisted' WHEN points = 0 THEN 'no_point' WHEN records = 0 THEN 'no_records'
            WHEN code_rows = 0 THEN 'no_code' WHEN station_rows > 1 OR code_rows > 1 THEN 'repeated'
            ELSE 'ok' END AS status
FROM listed FULL JOIN coded USING (station) FULL JOIN reporting USING (station)
WHERE station IS NOT NULL
