WITH v AS (SELECT pet_id, issue, visit_date, count(*) AS visits FROM pet_health
           WHERE pet_id IS NOT NULL AND visit_date IS NOT NULL GROUP BY 1, 2, 3)
SELECT pet_id, issue, visit_date, visits,
       lead(visit_date) OVER (PARTITION BY pet_id, issue ORDER BY visit_date) AS next_visit_date,
       (lead(visit_date) OVER (PARTITION BY pet_id, issue ORDER BY visit_date) - visit_date)::INTEGER AS days_to_next
FROM v
