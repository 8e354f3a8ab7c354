SELECT pet_type, count(*) AS count FROM consolidated GROUP BY pet_type
