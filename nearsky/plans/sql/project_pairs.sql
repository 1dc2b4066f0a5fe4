SELECT * EXCLUDE (distance) FROM $great_circle_distance
