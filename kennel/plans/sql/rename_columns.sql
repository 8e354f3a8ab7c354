SELECT pet_id, visit_date AS date, issue, resolution FROM pet_health
