SELECT DATE '2024-12-31' AS run_date, series, category, value FROM (
    SELECT 'number_of_owners' AS series, NULL::VARCHAR AS category,
           (SELECT count(*) FROM (SELECT DISTINCT owner_id FROM users)) AS value
    UNION ALL
    SELECT 'number_of_pets', NULL, (SELECT count(*) FROM (SELECT DISTINCT pet_id FROM users))
    UNION ALL
    SELECT 'pets_by_type', pet_type, count(*) FROM (SELECT DISTINCT pet_id, pet_type FROM users) GROUP BY pet_type
    UNION ALL
    SELECT 'owners_by_age_group', owner_age_group, count(*)
    FROM (SELECT DISTINCT owner_id, owner_age_group FROM users) GROUP BY owner_age_group
    UNION ALL
    SELECT 'entries_by_activity', activity_type, count(*) FROM entries WHERE date = DATE '2024-12-31' GROUP BY activity_type
    UNION ALL
    SELECT 'entries_total', NULL, (SELECT count(*) FROM entries WHERE date = DATE '2024-12-31'))
