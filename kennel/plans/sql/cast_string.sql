SELECT activity_type, owner_age_group, pet_type FROM consolidated
