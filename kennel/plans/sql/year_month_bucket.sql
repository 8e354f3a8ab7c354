SELECT date, strftime(date, '%Y-%m') AS year_month FROM pet_activities
