WITH visit AS (
    SELECT DISTINCT pet_id, visit_date, coalesce(issue, '') AS issue
    FROM pet_health WHERE pet_id IS NOT NULL AND visit_date IS NOT NULL),
activity AS (
    SELECT pet_id, date, count(*) AS n, coalesce(sum(minutes), 0) AS minutes
    FROM numeric_minutes WHERE source = 'activity' AND activity_type <> 'Health' GROUP BY pet_id, date)
SELECT issue, count(DISTINCT (v.pet_id, visit_date)) AS visits,
       coalesce(sum(n) FILTER (WHERE date < visit_date), 0)::BIGINT AS entries_before,
       coalesce(sum(n) FILTER (WHERE date > visit_date), 0)::BIGINT AS entries_after,
       coalesce(sum(minutes) FILTER (WHERE date < visit_date), 0)::DOUBLE AS minutes_before,
       coalesce(sum(minutes) FILTER (WHERE date > visit_date), 0)::DOUBLE AS minutes_after
FROM visit v LEFT JOIN activity a ON a.pet_id = v.pet_id AND date BETWEEN visit_date - 14 AND visit_date + 14 AND date <> visit_date
GROUP BY issue
