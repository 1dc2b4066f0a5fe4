SELECT record_id, rule_no, conditions FROM $labelled_observations
