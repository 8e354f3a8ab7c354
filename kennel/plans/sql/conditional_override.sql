SELECT pet_id, date, issue, resolution, coalesce(activity_type, 'Health') AS activity_type,
       CASE WHEN coalesce(activity_type, 'Health') = 'Health' THEN '0' ELSE duration_minutes END AS duration_minutes
FROM raw_log
