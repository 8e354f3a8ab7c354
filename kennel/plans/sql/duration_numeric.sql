SELECT duration_minutes, any_value(minutes) AS minutes, count(*) AS rows
FROM numeric_minutes GROUP BY duration_minutes
