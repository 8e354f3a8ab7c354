WITH days AS (SELECT CAST(range AS DATE) AS date
              FROM range(DATE '2022-01-01', DATE '2025-01-01', INTERVAL 1 DAY)),
d AS (SELECT days.date, coalesce(c.n, 0) AS entries
      FROM days LEFT JOIN (SELECT date, count(*) AS n FROM entries GROUP BY 1) c USING (date)),
s AS (SELECT date, entries,
             avg(entries) OVER w AS mean_28d, stddev_pop(entries) OVER w AS sd_28d
      FROM d WINDOW w AS (ORDER BY date ROWS BETWEEN 28 PRECEDING AND 1 PRECEDING))
SELECT date, entries, mean_28d, sd_28d,
       CASE WHEN sd_28d > 0 THEN (entries - mean_28d) / sd_28d END AS z
FROM s
WHERE date >= DATE '2022-01-29' AND sd_28d > 0 AND abs((entries - mean_28d) / sd_28d) > 3
