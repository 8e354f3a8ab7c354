SELECT drop_file, feed, found, expected
FROM (SELECT drop_file, feed,
             array_to_string([regexp_replace(x, '^"(.*)"$', '\1') FOR x IN
                 string_split(regexp_replace(regexp_replace(line, '\r$', ''), '^' || chr(65279), ''), ',')], ',') AS found,
             CASE feed WHEN 'pet_activities' THEN 'pet_id,date,activity_type,duration_minutes'
                       WHEN 'pet_health' THEN 'pet_id,visit_date,issue,resolution'
                       ELSE 'owner_id,pet_id,owner_age_group,pet_type' END AS expected
      FROM feed_lines WHERE line_no = 1)
WHERE found IS DISTINCT FROM expected
