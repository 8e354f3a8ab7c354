SELECT date, month(date)::INTEGER AS month FROM pet_activities
