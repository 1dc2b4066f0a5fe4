SELECT record_id, station, sunshine, conditions FROM $labelled_observations WHERE rule_no IS NULL
