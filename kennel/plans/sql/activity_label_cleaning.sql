SELECT raw_label, clean_label, rows,
       raw_label IS NULL OR clean_label <> raw_label AS changed
FROM (SELECT activity_type AS raw_label,
             CASE coalesce(activity_type, 'Health') WHEN 'Walk' THEN 'Walking'
                 WHEN 'Play' THEN 'Playing' WHEN 'Rest' THEN 'Resting'
                 ELSE coalesce(activity_type, 'Health') END AS clean_label,
             count(*) AS rows
      FROM pet_activities GROUP BY 1, 2)
