SELECT pet_id, count(*) AS rows,
       count(DISTINCT owner_id) + max(CASE WHEN owner_id IS NULL THEN 1 ELSE 0 END) AS owners,
       count(DISTINCT pet_type) + max(CASE WHEN pet_type IS NULL THEN 1 ELSE 0 END) AS pet_types,
       count(*) - count(DISTINCT (owner_id, pet_id, owner_age_group, pet_type)) AS exact_repeats
FROM users WHERE pet_id IS NOT NULL GROUP BY pet_id HAVING count(*) >= 2
