SELECT activity_type, count(*) AS rows,
       count(*) FILTER (WHERE duration_minutes IS NULL) AS missing,
       count(minutes) AS numeric,
       count(*) - count(*) FILTER (WHERE duration_minutes IS NULL) - count(minutes) AS unreadable,
       min(minutes) AS min_minutes, max(minutes) AS max_minutes, avg(minutes) AS mean_minutes
FROM numeric_minutes WHERE source = 'activity' GROUP BY activity_type
