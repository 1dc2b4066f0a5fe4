WITH drawn AS $sample_exact
SELECT * FROM $sampled_report_fields
