SELECT year_month, count(*) AS entries, count(DISTINCT pet_id) AS active_pets,
       count(DISTINCT owner_id) + max(CASE WHEN owner_id IS NULL THEN 1 ELSE 0 END) AS active_owners
FROM entries WHERE year_month IS NOT NULL GROUP BY year_month ORDER BY year_month
