SELECT activity_type, count(*) AS rows, count(DISTINCT pet_id) AS pets
FROM unified WHERE activity_type NOT IN ('Walking', 'Playing', 'Resting', 'Health')
GROUP BY activity_type
