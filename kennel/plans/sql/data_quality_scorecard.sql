SELECT 'users' AS table_name, 'owner_id' AS column_name, count(*) AS rows,
       count(*) FILTER (WHERE owner_id IS NULL) AS nulls, 0 AS empty, 0 AS dash, 0 AS blank_padded FROM users
UNION ALL SELECT 'users', 'pet_id', count(*), count(*) FILTER (WHERE pet_id IS NULL), 0, 0, 0 FROM users
UNION ALL SELECT 'users', 'owner_age_group', count(*), count(*) FILTER (WHERE owner_age_group IS NULL),
       count(*) FILTER (WHERE owner_age_group = ''), count(*) FILTER (WHERE owner_age_group = '-'),
       count(*) FILTER (WHERE regexp_matches(owner_age_group, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) FROM users
UNION ALL SELECT 'users', 'pet_type', count(*), count(*) FILTER (WHERE pet_type IS NULL),
       count(*) FILTER (WHERE pet_type = ''), count(*) FILTER (WHERE pet_type = '-'),
       count(*) FILTER (WHERE regexp_matches(pet_type, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) FROM users
UNION ALL SELECT 'pet_activities', 'pet_id', count(*), count(*) FILTER (WHERE pet_id IS NULL), 0, 0, 0 FROM pet_activities
UNION ALL SELECT 'pet_activities', 'date', count(*), count(*) FILTER (WHERE date IS NULL), 0, 0, 0 FROM pet_activities
UNION ALL SELECT 'pet_activities', 'activity_type', count(*), count(*) FILTER (WHERE activity_type IS NULL),
       count(*) FILTER (WHERE activity_type = ''), count(*) FILTER (WHERE activity_type = '-'),
       count(*) FILTER (WHERE regexp_matches(activity_type, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) FROM pet_activities
UNION ALL SELECT 'pet_activities', 'duration_minutes', count(*), count(*) FILTER (WHERE duration_minutes IS NULL),
       count(*) FILTER (WHERE duration_minutes = ''), count(*) FILTER (WHERE duration_minutes = '-'),
       count(*) FILTER (WHERE regexp_matches(duration_minutes, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) FROM pet_activities
UNION ALL SELECT 'pet_activities', 'drop_date', count(*), count(*) FILTER (WHERE drop_date IS NULL), 0, 0, 0 FROM pet_activities
UNION ALL SELECT 'pet_health', 'pet_id', count(*), count(*) FILTER (WHERE pet_id IS NULL), 0, 0, 0 FROM pet_health
UNION ALL SELECT 'pet_health', 'visit_date', count(*), count(*) FILTER (WHERE visit_date IS NULL), 0, 0, 0 FROM pet_health
UNION ALL SELECT 'pet_health', 'issue', count(*), count(*) FILTER (WHERE issue IS NULL),
       count(*) FILTER (WHERE issue = ''), count(*) FILTER (WHERE issue = '-'),
       count(*) FILTER (WHERE regexp_matches(issue, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) FROM pet_health
UNION ALL SELECT 'pet_health', 'resolution', count(*), count(*) FILTER (WHERE resolution IS NULL),
       count(*) FILTER (WHERE resolution = ''), count(*) FILTER (WHERE resolution = '-'),
       count(*) FILTER (WHERE regexp_matches(resolution, '^[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]|[\s\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]$')) FROM pet_health
UNION ALL SELECT 'pet_health', 'drop_date', count(*), count(*) FILTER (WHERE drop_date IS NULL), 0, 0, 0 FROM pet_health
