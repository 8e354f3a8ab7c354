WITH passed AS (SELECT drop_file FROM drop_gates WHERE violations = 0),
reg AS (SELECT owner_id, pet_id, owner_age_group, pet_type FROM users
        UNION ALL
        SELECT i1, i2, f3, f4 FROM drop_typed WHERE feed = 'users' AND drop_file IN (SELECT drop_file FROM passed)),
log AS (
    SELECT drop_file, line_no, i1 AS pet_id, d2 AS date, 'Health' AS activity_type, '0' AS duration_minutes,
           coalesce(f3, '') AS issue, coalesce(f4, '') AS resolution
    FROM drop_typed WHERE feed = 'pet_health' AND drop_file IN (SELECT drop_file FROM passed)
    UNION ALL
    SELECT drop_file, line_no, pet_id, date, label, CASE WHEN label = 'Health' THEN '0' ELSE nullif(duration_minutes, '-') END, '', ''
    FROM (SELECT drop_file, line_no, i1 AS pet_id, d2 AS date, f4 AS duration_minutes,
                 CASE coalesce(f3, 'Health') WHEN 'Walk' THEN 'Walking' WHEN 'Play' THEN 'Playing'
                     WHEN 'Rest' THEN 'Resting' ELSE coalesce(f3, 'Health') END AS label
          FROM drop_typed WHERE feed = 'pet_activities' AND drop_file IN (SELECT drop_file FROM passed))),
traced AS (SELECT l.drop_file, l.line_no, strftime(l.date, '%Y-%m') AS year_month, l.activity_type FROM reg r LEFT JOIN log l ON r.pet_id = l.pet_id)
SELECT 'entries_by_month' AS series, year_month AS category, drop_file, count(DISTINCT line_no) AS lines, count(*) AS rows
FROM traced GROUP BY year_month, drop_file
UNION ALL
SELECT 'entries_by_activity', activity_type, drop_file, count(DISTINCT line_no), count(*) FROM traced GROUP BY activity_type, drop_file
