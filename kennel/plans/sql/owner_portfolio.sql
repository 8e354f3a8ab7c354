SELECT owner_id, count(DISTINCT pet_id) AS pets,
       CASE WHEN count(pet_type) > 0 THEN array_to_string(list_sort(list_distinct(list(pet_type))), ',') END AS pet_types,
       count(*) FILTER (WHERE activity_type IS NOT NULL) AS entries, max(date) AS last_date
FROM consolidated GROUP BY owner_id
