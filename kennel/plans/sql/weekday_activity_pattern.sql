SELECT weekday, activity_type, count, count / sum(count) OVER (PARTITION BY weekday) AS share
FROM (SELECT isodow(date)::INTEGER AS weekday, activity_type, count(*) AS count
      FROM entries WHERE date IS NOT NULL GROUP BY 1, 2)
