WITH m AS (SELECT year_month, count(*) AS entries FROM entries
           WHERE year_month IS NOT NULL GROUP BY 1),
p AS (SELECT m.year_month, m.entries,
             CASE WHEN m.year_month = (SELECT min(year_month) FROM m) THEN NULL
                  ELSE coalesce(prev.entries, 0) END AS prev_entries
      FROM m LEFT JOIN m prev
        ON prev.year_month = strftime(CAST(m.year_month || '-01' AS DATE) - INTERVAL 1 MONTH, '%Y-%m'))
SELECT year_month, entries, prev_entries, entries - prev_entries AS change,
       CASE WHEN prev_entries <> 0 THEN (entries - prev_entries) / prev_entries END AS pct_change
FROM p
