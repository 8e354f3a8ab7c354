SELECT 'pets_by_type' AS series, pet_type AS category, count(*) AS count
FROM (SELECT DISTINCT pet_id, pet_type FROM consolidated) GROUP BY pet_type
UNION ALL
SELECT 'owners_by_age_group', owner_age_group, count(*)
FROM (SELECT DISTINCT owner_id, owner_age_group FROM consolidated) GROUP BY owner_age_group
UNION ALL
SELECT 'entries_by_month', year_month, count(*) FROM consolidated GROUP BY year_month
UNION ALL
SELECT 'entries_by_activity', activity_type, count(*) FROM consolidated GROUP BY activity_type
