SELECT count(*) AS owners FROM (SELECT DISTINCT owner_id FROM users)
