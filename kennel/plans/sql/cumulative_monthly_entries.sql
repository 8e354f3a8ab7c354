SELECT year_month, entries, sum(entries) OVER (ORDER BY year_month) AS cumulative
FROM (SELECT year_month, count(*) AS entries FROM entries WHERE year_month IS NOT NULL GROUP BY 1)
ORDER BY year_month
