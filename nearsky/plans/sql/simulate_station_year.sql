WITH RECURSIVE history AS MATERIALIZED $daily_records,
members AS (
    SELECT h.station, h.obs_day, h.conditions,
           unnest([month(h.obs_day) || p.conditions, month(h.obs_day)::VARCHAR, 'all']) AS pool
    FROM history h LEFT JOIN history p ON p.station = h.station AND p.obs_day = h.obs_day - 1
),
pools AS MATERIALIZED (
    SELECT station, pool, list({'day': obs_day, 'conditions': conditions} ORDER BY obs_day) AS days
    FROM members GROUP BY station, pool
),
chain(station, sim_day, source) AS (
    SELECT DISTINCT station, DATE '2017-12-31', {'day': NULL::DATE, 'conditions': NULL::VARCHAR} FROM history
    UNION ALL
    SELECT station, next_day, days[1 + floor(len(days) * draw)::INTEGER]
    FROM (
        SELECT c.station, c.sim_day + 1 AS next_day, coalesce(a.days, b.days, d.days) AS days,
               ('0x' || left(md5('42|simulate|' || c.station || '|' || (c.sim_day + 1)), 8))::BIGINT / 4294967296e0 AS draw
        FROM chain c
        LEFT JOIN pools a ON a.station = c.station AND a.pool = month(c.sim_day + 1) || c.source.conditions
        LEFT JOIN pools b ON b.station = c.station AND b.pool = month(c.sim_day + 1)::VARCHAR
        JOIN pools d ON d.station = c.station AND d.pool = 'all'
        WHERE c.sim_day < DATE '2018-12-31'
    )
)
SELECT c.station, sim_day, obs_day AS source_day, h.conditions, temperature, pressure, humidity
FROM chain c JOIN history h ON h.station = c.station AND h.obs_day = c.source.day
