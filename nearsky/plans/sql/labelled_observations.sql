WITH raw AS (SELECT * FROM observations)
SELECT * FROM $labelled_raw
