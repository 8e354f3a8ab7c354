SELECT date, year(date)::INTEGER AS year FROM pet_activities
