SELECT activity_type, CASE coalesce(activity_type, 'Health') WHEN 'Walk' THEN 'Walking'
       WHEN 'Play' THEN 'Playing' WHEN 'Rest' THEN 'Resting' ELSE coalesce(activity_type, 'Health') END AS label
FROM pet_activities
