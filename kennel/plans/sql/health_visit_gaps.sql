WITH v AS (SELECT pet_id, visit_date, count(*) AS visits FROM pet_health WHERE visit_date IS NOT NULL GROUP BY 1, 2)
SELECT pet_id, visit_date, visits,
       lag(visit_date) OVER (PARTITION BY pet_id ORDER BY visit_date) AS prev_visit_date,
       (visit_date - lag(visit_date) OVER (PARTITION BY pet_id ORDER BY visit_date))::INTEGER AS gap_days
FROM v
