-- Shared definitions: the cleaned unified log and the consolidated table.
WITH unified AS (
    SELECT 'health' AS source, pet_id, visit_date AS date, 'Health' AS activity_type,
           '0' AS duration_minutes, coalesce(issue, '') AS issue,
           coalesce(resolution, '') AS resolution, drop_date
    FROM pet_health
    UNION ALL
    SELECT 'activity', pet_id, date, label,
           CASE WHEN label = 'Health' THEN '0' ELSE nullif(duration_minutes, '-') END,
           '', '', drop_date
    FROM (SELECT *, CASE coalesce(activity_type, 'Health')
                        WHEN 'Walk' THEN 'Walking' WHEN 'Play' THEN 'Playing'
                        WHEN 'Rest' THEN 'Resting' ELSE coalesce(activity_type, 'Health') END AS label
          FROM pet_activities) a
),
raw_log AS (
    SELECT 'health' AS source, pet_id, visit_date AS date, NULL::VARCHAR AS activity_type,
           NULL::VARCHAR AS duration_minutes, issue, resolution, drop_date
    FROM pet_health
    UNION ALL
    SELECT 'activity', pet_id, date, activity_type, duration_minutes, NULL, NULL, drop_date
    FROM pet_activities
),
consolidated AS (
    SELECT u.pet_id, l.date, l.activity_type, l.duration_minutes, l.issue, l.resolution,
           u.owner_id, u.owner_age_group, u.pet_type, strftime(l.date, '%Y-%m') AS year_month
    FROM users u LEFT JOIN unified l ON u.pet_id = l.pet_id
),
entries AS (
    SELECT * FROM consolidated WHERE activity_type IS NOT NULL
),
numeric_minutes AS (
    SELECT *, CASE WHEN regexp_matches(trim(duration_minutes, ' ' || chr(9) || chr(10) || chr(13)),
                                       '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
                   THEN TRY_CAST(trim(duration_minutes, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE)
              END AS minutes
    FROM unified
),
drop_lines AS (
    SELECT drop_file, line_no, feed, received_at, regexp_replace(line, '\r$', '') AS text
    FROM feed_lines
),
drop_values AS (
    SELECT drop_file, line_no, feed, text,
           [CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"')
                 THEN nullif(replace(substr(x, 2, length(x) - 2), '""', '"'), '')
                 ELSE nullif(x, '') END
            FOR x IN regexp_extract_all(',' || text, ',((?:[^,"]|"[^"]*"?)*)', 1)] AS v
    FROM drop_lines WHERE line_no > 1 AND text <> ''
),
drop_typed AS (
    SELECT drop_file, line_no, feed, text, v, len(v) AS n_fields,
           v[1] AS f1, v[2] AS f2, v[3] AS f3, v[4] AS f4,
           CASE WHEN regexp_full_match(v[1], '[+-]?[0-9]+') THEN TRY_CAST(v[1] AS BIGINT) END AS i1,
           CASE WHEN regexp_full_match(v[2], '[+-]?[0-9]+') THEN TRY_CAST(v[2] AS BIGINT) END AS i2,
           CASE WHEN regexp_full_match(v[2], '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                THEN CAST(try_strptime(v[2], '%Y-%m-%d') AS DATE) END AS d2
    FROM drop_values
),
drop_checked AS (
    SELECT *,
           CASE feed WHEN 'pet_activities' THEN d2 IS NULL ELSE i2 IS NULL END AS unused_gate,
           CASE WHEN n_fields <> 4 THEN 'field_count'
                WHEN feed IN ('pet_activities', 'pet_health') AND f1 IS NOT NULL AND i1 IS NULL THEN 'bad_id'
                WHEN feed = 'users' AND ((f1 IS NOT NULL AND i1 IS NULL) OR (f2 IS NOT NULL AND i2 IS NULL)) THEN 'bad_id'
                WHEN feed IN ('pet_activities', 'pet_health') AND f2 IS NOT NULL AND d2 IS NULL THEN 'bad_date'
           END AS reason,
           CASE feed WHEN 'pet_activities' THEN d2 IS NULL
                     WHEN 'pet_health' THEN i1 IS NULL
                     ELSE i2 IS NULL END AS gate_null
    FROM drop_typed
),
drop_gates AS (
    SELECT f.drop_file, f.feed,
           CASE f.feed WHEN 'pet_activities' THEN 'date' ELSE 'pet_id' END AS gate_column,
           count(c.line_no) AS data_rows,
           count(c.line_no) FILTER (WHERE c.gate_null) AS violations
    FROM (SELECT DISTINCT drop_file, feed FROM feed_lines) f
    LEFT JOIN drop_checked c ON c.drop_file = f.drop_file
    GROUP BY f.drop_file, f.feed
)
