WITH p AS (SELECT DISTINCT pet_id FROM users WHERE pet_id IS NOT NULL)
SELECT p.pet_id, count(l.pet_id) AS entries,
       count(*) FILTER (WHERE l.activity_type = 'Walking') AS walking,
       count(*) FILTER (WHERE l.activity_type = 'Playing') AS playing,
       count(*) FILTER (WHERE l.activity_type = 'Resting') AS resting,
       count(*) FILTER (WHERE l.activity_type = 'Health') AS health,
       count(*) FILTER (WHERE l.activity_type NOT IN ('Walking', 'Playing', 'Resting', 'Health')) AS other,
       min(l.date) AS first_date, max(l.date) AS last_date
FROM p LEFT JOIN unified l USING (pet_id) GROUP BY p.pet_id
