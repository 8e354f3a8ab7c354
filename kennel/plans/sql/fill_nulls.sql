SELECT pet_id, date, coalesce(issue, '') AS issue, coalesce(resolution, '') AS resolution,
       activity_type, duration_minutes
FROM raw_log
