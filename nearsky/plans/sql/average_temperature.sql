SELECT record_id, min_temp, max_temp, temperature FROM $labelled_observations
