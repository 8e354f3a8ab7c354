SELECT pet_id, date, activity_type, duration_minutes FROM pet_activities WHERE date IS NULL
