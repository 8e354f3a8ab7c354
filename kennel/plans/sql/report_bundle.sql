SELECT 'summary' AS sheet, 'number_of_owners' AS series, NULL::VARCHAR AS category,
       (SELECT count(*) FROM (SELECT DISTINCT owner_id FROM consolidated)) AS value
UNION ALL
SELECT 'summary', 'number_of_pets', NULL, (SELECT count(*) FROM (SELECT DISTINCT pet_id FROM consolidated))
UNION ALL
SELECT 'series', 'pets_by_type', pet_type, count(*) FROM (SELECT DISTINCT pet_id, pet_type FROM consolidated) GROUP BY pet_type
UNION ALL
SELECT 'series', 'owners_by_age_group', owner_age_group, count(*)
FROM (SELECT DISTINCT owner_id, owner_age_group FROM consolidated) GROUP BY owner_age_group
UNION ALL
SELECT 'series', 'entries_by_month', year_month, count(*) FROM consolidated GROUP BY year_month
UNION ALL
SELECT 'series', 'entries_by_activity', activity_type, count(*) FROM consolidated GROUP BY activity_type
