SELECT coalesce(h.issue, '') AS issue, coalesce(h.resolution, '') AS resolution,
       count(*) AS visits, count(DISTINCT h.pet_id) AS pets
FROM pet_health h JOIN users u ON h.pet_id = u.pet_id GROUP BY 1, 2
