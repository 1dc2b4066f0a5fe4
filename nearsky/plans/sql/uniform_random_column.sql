SELECT place_id, draw FROM $assign_random_date
