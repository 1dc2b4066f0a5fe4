SELECT *, count(*) OVER (PARTITION BY station, obs_day) AS records
FROM $labelled_observations
WHERE station IS NOT NULL AND obs_day IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY station, obs_day ORDER BY record_id DESC) = 1
