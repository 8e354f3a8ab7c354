SELECT 'number_of_owners' AS metric, (SELECT count(*) FROM (SELECT DISTINCT owner_id FROM consolidated)) AS value
UNION ALL
SELECT 'number_of_pets', (SELECT count(*) FROM (SELECT DISTINCT pet_id FROM consolidated))
