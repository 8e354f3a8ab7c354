SELECT * FROM (VALUES (1, 'pet_id', 'bigint', true), (2, 'date', 'date', true),
    (3, 'activity_type', 'string', true), (4, 'duration_minutes', 'string', true),
    (5, 'issue', 'string', true), (6, 'resolution', 'string', true),
    (7, 'owner_id', 'bigint', true), (8, 'owner_age_group', 'string', true),
    (9, 'pet_type', 'string', true), (10, 'year_month', 'string', true))
    AS t(position, name, type, nullable)
