SELECT date, CAST(year(date) AS VARCHAR) || '-' || lpad(CAST(month(date) AS VARCHAR), 2, '0') AS concatenated
FROM pet_activities
