SELECT source, pet_id, CASE WHEN pet_id IS NULL THEN 'no_pet_id' ELSE 'unregistered' END AS reason,
       count(*) AS rows, min(date) AS first_date, max(date) AS last_date
FROM raw_log
WHERE pet_id IS NULL OR pet_id NOT IN (SELECT pet_id FROM users WHERE pet_id IS NOT NULL)
GROUP BY source, pet_id
