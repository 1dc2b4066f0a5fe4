WITH cells AS (
    SELECT make_date(2016, range, 1) AS month_start,
           unnest(['Rainy', 'Windy', 'Humid', 'Cloudy', 'Partial Cloudy', 'Sunny', 'Clear Sky']) AS conditions
    FROM range(1, 13)
), reported AS (
    SELECT date_trunc('month', obs_day)::DATE AS month_start, conditions, count(*) AS n FROM $place_report_all GROUP BY ALL
), observed AS (
    SELECT date_trunc('month', obs_day)::DATE AS month_start, conditions, count(*) AS n FROM $daily_records GROUP BY ALL
)
SELECT month_start, conditions, coalesce(reported.n, 0) AS report_rows, coalesce(observed.n, 0) AS history_days,
       report_rows / sum(reported.n) OVER (PARTITION BY month_start) AS report_share,
       history_days / sum(observed.n) OVER (PARTITION BY month_start) AS history_share
FROM cells LEFT JOIN reported USING (month_start, conditions) LEFT JOIN observed USING (month_start, conditions)
