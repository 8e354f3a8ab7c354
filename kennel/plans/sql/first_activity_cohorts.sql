WITH pm AS (SELECT DISTINCT pet_id, year_month FROM entries WHERE date IS NOT NULL),
c AS (SELECT pet_id, min(year_month) AS cohort_month FROM pm GROUP BY pet_id),
a AS (SELECT c.cohort_month,
             (CAST(substr(pm.year_month, 1, 4) AS INTEGER) * 12 + CAST(substr(pm.year_month, 6, 2) AS INTEGER)
              - CAST(substr(c.cohort_month, 1, 4) AS INTEGER) * 12 - CAST(substr(c.cohort_month, 6, 2) AS INTEGER)) AS months_since,
             count(*) AS active_pets
      FROM pm JOIN c USING (pet_id) GROUP BY 1, 2)
SELECT cohort_month, months_since, active_pets,
       max(CASE WHEN months_since = 0 THEN active_pets END) OVER (PARTITION BY cohort_month) AS cohort_size
FROM a
