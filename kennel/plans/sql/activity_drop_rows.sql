SELECT drop_file, line_no, i1 AS pet_id, d2 AS date, f3 AS activity_type, f4 AS duration_minutes
FROM drop_typed WHERE feed = 'pet_activities'
