SELECT date, activity_type, count(*) AS count, count(DISTINCT pet_id) AS pets
FROM entries WHERE date IS NOT NULL GROUP BY 1, 2
