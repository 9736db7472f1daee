SELECT * EXCLUDE (modified_at, place) FROM judged_records
