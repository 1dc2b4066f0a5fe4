SELECT record_id, humidity_9am, humidity FROM $labelled_observations
