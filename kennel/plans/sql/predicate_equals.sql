SELECT activity_type, activity_type = 'Walk' AS is_walk FROM pet_activities
