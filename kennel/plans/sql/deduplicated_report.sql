WITH once AS (
    SELECT DISTINCT source, pet_id, date, activity_type, duration_minutes, issue, resolution
    FROM raw_log WHERE pet_id IN (SELECT pet_id FROM users)),
labelled AS (
    SELECT strftime(date, '%Y-%m') AS year_month,
           CASE coalesce(activity_type, 'Health') WHEN 'Walk' THEN 'Walking' WHEN 'Play' THEN 'Playing'
               WHEN 'Rest' THEN 'Resting' ELSE coalesce(activity_type, 'Health') END AS label FROM once),
reported AS (
    SELECT 'entries_by_month' AS series, year_month AS category, count(*) AS n FROM entries GROUP BY year_month
    UNION ALL SELECT 'entries_by_activity', activity_type, count(*) FROM entries GROUP BY activity_type),
deduplicated AS (
    SELECT 'entries_by_month' AS series, year_month AS category, count(*) AS n FROM labelled GROUP BY year_month
    UNION ALL SELECT 'entries_by_activity', label, count(*) FROM labelled GROUP BY label)
SELECT r.series, r.category, r.n AS reported, d.n AS deduplicated
FROM reported r JOIN deduplicated d ON d.series = r.series AND d.category IS NOT DISTINCT FROM r.category
