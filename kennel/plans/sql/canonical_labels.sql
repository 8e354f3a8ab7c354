SELECT pet_id, date, CASE activity_type WHEN 'Walk' THEN 'Walking' WHEN 'Play' THEN 'Playing'
       WHEN 'Rest' THEN 'Resting' ELSE activity_type END AS activity_type, duration_minutes
FROM pet_activities
