WITH landed AS (SELECT DISTINCT drop_file, received_at FROM feed_lines),
passed AS (SELECT t.*, l.received_at FROM drop_typed t JOIN landed l USING (drop_file)
           WHERE t.drop_file IN (SELECT drop_file FROM drop_gates WHERE violations = 0)),
registered AS (
    SELECT i2 AS pet_id, received_at, arg_max((i1, f3, f4), (drop_file, line_no)) AS held
    FROM passed WHERE feed = 'users' GROUP BY i2, received_at),
logged AS (
    SELECT drop_file, line_no, CASE feed WHEN 'pet_health' THEN 'health' ELSE 'activity' END AS source, i1 AS pet_id, d2 AS date,
           CASE WHEN feed = 'pet_health' THEN 'Health' ELSE CASE coalesce(f3, 'Health') WHEN 'Walk' THEN 'Walking' WHEN 'Play' THEN 'Playing'
               WHEN 'Rest' THEN 'Resting' ELSE coalesce(f3, 'Health') END END AS activity_type, received_at
    FROM passed WHERE feed <> 'users')
SELECT e.drop_file, e.line_no, e.source, e.pet_id, e.date, e.activity_type, held[1] AS owner_id, held[2] AS owner_age_group,
       held[3] AS pet_type, r.received_at AS registered_at
FROM logged e ASOF LEFT JOIN registered r ON e.pet_id = r.pet_id AND e.received_at >= r.received_at
