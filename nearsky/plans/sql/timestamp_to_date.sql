SELECT record_id, obs_date, obs_day FROM $labelled_observations
