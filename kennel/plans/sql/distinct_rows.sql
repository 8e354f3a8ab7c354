SELECT DISTINCT pet_id, pet_type FROM consolidated
