WITH d AS (SELECT date, count(*) AS entries FROM entries WHERE date IS NOT NULL GROUP BY 1)
SELECT a.date, a.entries, sum(b.entries) AS entries_7d, sum(b.entries) / 7.0 AS avg_7d
FROM d a JOIN d b ON b.date BETWEEN a.date - 6 AND a.date
GROUP BY a.date, a.entries
