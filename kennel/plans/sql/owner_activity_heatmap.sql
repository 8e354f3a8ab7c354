SELECT owner_age_group, year_month, isodow(date)::INTEGER AS weekday,
       count(*) AS entries, count(DISTINCT pet_id) AS pets
FROM entries WHERE date IS NOT NULL GROUP BY 1, 2, 3
