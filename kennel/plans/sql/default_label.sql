SELECT pet_id, date, issue, resolution, coalesce(activity_type, 'Health') AS activity_type, duration_minutes
FROM raw_log
