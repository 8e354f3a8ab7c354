SELECT pet_id, date, activity_type, duration_minutes, lpad(CAST(month(date) AS VARCHAR), 2, '0') AS month,
       year(date)::INTEGER AS year, strftime(date, '%Y-%m') AS year_month
FROM pet_activities
