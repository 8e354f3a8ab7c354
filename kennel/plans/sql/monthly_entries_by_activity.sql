SELECT year_month, activity_type, count(*) AS count FROM entries GROUP BY 1, 2
