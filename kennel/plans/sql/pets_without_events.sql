SELECT pet_id, count(*) AS registry_rows,
       count(DISTINCT owner_id) + max(CASE WHEN owner_id IS NULL THEN 1 ELSE 0 END) AS owners
FROM users
WHERE pet_id IS NOT NULL
  AND pet_id NOT IN (SELECT pet_id FROM pet_activities WHERE pet_id IS NOT NULL)
  AND pet_id NOT IN (SELECT pet_id FROM pet_health WHERE pet_id IS NOT NULL)
GROUP BY pet_id
