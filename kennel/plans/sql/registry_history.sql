WITH registered AS (
    SELECT i1 AS owner_id, i2 AS pet_id, f3 AS owner_age_group, f4 AS pet_type, l.received_at, t.drop_file, t.line_no
    FROM drop_typed t JOIN feed_lines l ON l.drop_file = t.drop_file AND l.line_no = t.line_no
    WHERE t.feed = 'users' AND t.drop_file IN (SELECT drop_file FROM drop_gates WHERE violations = 0)),
compared AS (
    SELECT *, row_number() OVER w = 1 OR lag(owner_age_group) OVER w IS DISTINCT FROM owner_age_group
              OR lag(pet_type) OVER w IS DISTINCT FROM pet_type AS changed
    FROM registered WINDOW w AS (PARTITION BY owner_id, pet_id ORDER BY received_at, drop_file, line_no))
SELECT owner_id, pet_id, row_number() OVER w AS version, owner_age_group, pet_type,
       received_at AS valid_from, lead(received_at) OVER w AS valid_to
FROM compared WHERE changed WINDOW w AS (PARTITION BY owner_id, pet_id ORDER BY received_at, drop_file, line_no)
