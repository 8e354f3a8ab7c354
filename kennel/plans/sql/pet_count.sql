SELECT count(*) AS pets FROM (SELECT DISTINCT pet_id FROM users)
