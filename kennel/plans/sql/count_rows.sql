SELECT 'pet_activities' AS table_name, count(*) AS rows FROM pet_activities
UNION ALL SELECT 'pet_health', count(*) FROM pet_health
UNION ALL SELECT 'users', count(*) FROM users
