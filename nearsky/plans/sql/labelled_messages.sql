-- Each feed message that has a station and a day, once.
WITH raw AS (SELECT DISTINCT * FROM observation_feed)
SELECT * FROM $labelled_raw WHERE station IS NOT NULL AND obs_day IS NOT NULL
