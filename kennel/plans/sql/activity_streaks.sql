WITH d AS (SELECT DISTINCT pet_id, date FROM pet_activities WHERE pet_id IS NOT NULL AND date IS NOT NULL),
r AS (SELECT pet_id, date, date - (row_number() OVER (PARTITION BY pet_id ORDER BY date))::INTEGER AS run FROM d),
runs AS (SELECT pet_id, run, count(*) AS length, min(date) AS start FROM r GROUP BY 1, 2),
ranked AS (SELECT pet_id, length, start, sum(length) OVER (PARTITION BY pet_id) AS active_days,
                  row_number() OVER (PARTITION BY pet_id ORDER BY length DESC, start) AS k FROM runs)
SELECT pet_id, active_days::BIGINT AS active_days, length::INTEGER AS longest_streak, start AS streak_start
FROM ranked WHERE k = 1
