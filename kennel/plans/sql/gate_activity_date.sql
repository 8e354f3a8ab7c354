SELECT 'pet_activities' AS table_name, 'date' AS column_name, count(*) FILTER (WHERE date IS NULL) AS violations
FROM pet_activities
