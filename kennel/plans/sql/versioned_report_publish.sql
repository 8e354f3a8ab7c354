WITH covered AS (
    SELECT 1 AS version, u.*, l.activity_type, l.date
    FROM users u LEFT JOIN (SELECT * FROM unified WHERE drop_date <= DATE '2023-12-31') l ON u.pet_id = l.pet_id
    UNION ALL SELECT 2, u.*, l.activity_type, l.date FROM users u LEFT JOIN unified l ON u.pet_id = l.pet_id),
figures AS (
    SELECT version, 'summary' AS sheet, 'number_of_owners' AS series, NULL::VARCHAR AS category,
           count(DISTINCT coalesce(owner_id, -1)) AS value FROM covered GROUP BY version
    UNION ALL SELECT version, 'summary', 'number_of_pets', NULL, count(DISTINCT coalesce(pet_id, -1)) FROM covered GROUP BY version
    UNION ALL SELECT version, 'series', 'pets_by_type', pet_type, count(*)
    FROM (SELECT DISTINCT version, pet_id, pet_type FROM covered) GROUP BY version, pet_type
    UNION ALL SELECT version, 'series', 'owners_by_age_group', owner_age_group, count(*)
    FROM (SELECT DISTINCT version, owner_id, owner_age_group FROM covered) GROUP BY version, owner_age_group
    UNION ALL SELECT version, 'series', 'entries_by_month', strftime(date, '%Y-%m') AS m, count(*) FROM covered GROUP BY version, m
    UNION ALL SELECT version, 'series', 'entries_by_activity', activity_type, count(*) FROM covered GROUP BY version, activity_type)
SELECT version, version = 2 AS is_current, sheet, series, category, value FROM figures
