WITH m AS (SELECT (year(date) - 2022) * 12 + month(date) - 1 AS t, count(*) AS y
           FROM entries WHERE date BETWEEN DATE '2022-01-01' AND DATE '2024-12-31' GROUP BY 1),
s AS (SELECT range::INTEGER AS t FROM range(0, 39)),
j AS (SELECT s.t, CASE WHEN s.t <= 35 THEN coalesce(m.y, 0) END AS actual FROM s LEFT JOIN m USING (t)),
f AS (SELECT regr_slope(actual, t) AS b, regr_intercept(actual, t) AS a FROM j WHERE t <= 35)
SELECT strftime(DATE '2022-01-01' + to_months(j.t), '%Y-%m') AS year_month, j.t, j.actual,
       f.a + f.b * j.t AS fitted
FROM j, f
