SELECT * FROM consolidated
ORDER BY year_month ASC NULLS FIRST, pet_id ASC NULLS FIRST, date ASC NULLS FIRST,
         activity_type ASC NULLS FIRST, duration_minutes ASC NULLS FIRST, issue ASC NULLS FIRST,
         resolution ASC NULLS FIRST, owner_id ASC NULLS FIRST, owner_age_group ASC NULLS FIRST,
         pet_type ASC NULLS FIRST
