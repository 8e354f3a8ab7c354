SELECT pet_type, lower(trim(pet_type)) AS folded_type, count(*) AS rows,
       count(DISTINCT pet_id) AS pets,
       count(*) OVER (PARTITION BY lower(trim(pet_type))) AS spellings
FROM users GROUP BY pet_type
