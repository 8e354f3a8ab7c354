SELECT 'pet_activities' AS table_name, 'date' AS column_name,
       (SELECT count(*) FILTER (WHERE date IS NULL) FROM pet_activities) AS violations
UNION ALL
SELECT 'pet_health', 'pet_id', (SELECT count(*) FILTER (WHERE pet_id IS NULL) FROM pet_health)
UNION ALL
SELECT 'users', 'pet_id', (SELECT count(*) FILTER (WHERE pet_id IS NULL) FROM users)
