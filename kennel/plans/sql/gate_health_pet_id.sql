SELECT 'pet_health' AS table_name, 'pet_id' AS column_name, count(*) FILTER (WHERE pet_id IS NULL) AS violations
FROM pet_health
