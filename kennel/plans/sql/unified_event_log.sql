SELECT source, pet_id, date, activity_type, duration_minutes, issue, resolution, drop_date
FROM unified
