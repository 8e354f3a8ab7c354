SELECT source, pet_id, date, activity_type, duration_minutes, issue, resolution,
       count(*) AS copies, count(DISTINCT drop_date) AS nights
FROM raw_log
GROUP BY source, pet_id, date, activity_type, duration_minutes, issue, resolution
HAVING count(*) >= 2
