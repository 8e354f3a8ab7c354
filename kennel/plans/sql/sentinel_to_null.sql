SELECT pet_id, date, activity_type, nullif(duration_minutes, '-') AS duration_minutes FROM pet_activities
