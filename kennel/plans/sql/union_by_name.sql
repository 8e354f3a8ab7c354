SELECT pet_id, date, issue, resolution, activity_type, duration_minutes FROM raw_log
