SELECT year_month, pet_id, activity_type FROM consolidated
