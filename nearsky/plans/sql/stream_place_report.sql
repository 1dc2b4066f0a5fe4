SELECT * EXCLUDE (record_id) FROM $project_report
