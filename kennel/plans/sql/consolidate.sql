SELECT pet_id, date, activity_type, duration_minutes, issue, resolution, owner_id,
       owner_age_group, pet_type, year_month
FROM consolidated
