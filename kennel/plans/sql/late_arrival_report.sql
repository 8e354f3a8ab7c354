SELECT drop_date, source, count(*) AS rows,
       count(*) FILTER (WHERE date IS NOT NULL AND drop_date - date > 1) AS late_rows,
       max(drop_date - date) FILTER (WHERE date IS NOT NULL AND drop_date - date > 1)::INTEGER AS max_lag_days,
       min(date) FILTER (WHERE date IS NOT NULL AND drop_date - date > 1) AS oldest_date
FROM raw_log GROUP BY drop_date, source
