SELECT source, reason, year(date)::INTEGER AS year, count(*) AS rows
FROM (SELECT source, date,
             CASE WHEN date < DATE '2022-01-01' THEN 'before_period'
                  WHEN date > DATE '2024-12-31' THEN 'after_period'
                  WHEN date > drop_date THEN 'after_arrival' END AS reason
      FROM raw_log)
WHERE reason IS NOT NULL GROUP BY 1, 2, 3
