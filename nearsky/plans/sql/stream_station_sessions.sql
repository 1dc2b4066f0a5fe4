WITH starts AS (
    SELECT station, received_at,
           epoch_us(received_at) - epoch_us(lag(received_at) OVER (PARTITION BY station ORDER BY received_at))
               > 48 * 3600 * 1000000::BIGINT AS is_start
    FROM (SELECT DISTINCT * FROM observation_feed WHERE station IS NOT NULL)
), sessions AS (
    SELECT *, count(*) FILTER (is_start) OVER (PARTITION BY station ORDER BY received_at) AS session_no FROM starts
)
SELECT station, min(received_at) AS first_at, max(received_at) AS last_at, count(*) AS messages
FROM sessions
GROUP BY station, session_no
