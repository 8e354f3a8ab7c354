SELECT u.pet_id, l.date, l.activity_type, l.duration_minutes, l.issue, l.resolution,
       u.owner_id, u.owner_age_group, u.pet_type
FROM users u LEFT JOIN unified l ON u.pet_id = l.pet_id
