SELECT date, lpad(CAST(month(date) AS VARCHAR), 2, '0') AS month_padded FROM pet_activities
