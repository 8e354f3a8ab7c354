WITH p AS (SELECT pet_id, min(pet_type) AS pet_type FROM users WHERE pet_id IS NOT NULL GROUP BY 1),
l AS (SELECT pet_id, max(date) AS last_date FROM entries WHERE date <= DATE '2024-12-31' GROUP BY 1)
SELECT p.pet_id, p.pet_type, l.last_date, (DATE '2024-12-31' - l.last_date)::INTEGER AS days_inactive
FROM p LEFT JOIN l USING (pet_id)
WHERE l.last_date IS NULL OR DATE '2024-12-31' - l.last_date > 90
