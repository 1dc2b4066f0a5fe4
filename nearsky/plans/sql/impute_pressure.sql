SELECT record_id, pressure_9am, pressure FROM $labelled_observations
