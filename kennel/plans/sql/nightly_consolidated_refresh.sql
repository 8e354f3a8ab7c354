WITH nights AS (
    SELECT drop_date, count(u.pet_id) AS new_entries
    FROM raw_log l LEFT JOIN users u ON u.pet_id = l.pet_id GROUP BY drop_date),
firsts AS (SELECT pet_id, min(drop_date) AS first_night FROM raw_log WHERE pet_id IS NOT NULL GROUP BY pet_id),
padded AS (
    SELECT n.drop_date, n.new_entries, (SELECT count(*) FROM users) - count(f.pet_id) AS padding_rows
    FROM nights n LEFT JOIN (SELECT u.pet_id, first_night FROM users u JOIN firsts USING (pet_id)) f ON f.first_night <= n.drop_date
    GROUP BY n.drop_date, n.new_entries)
SELECT drop_date, new_entries, padding_rows, (sum(new_entries) OVER (ORDER BY drop_date) + padding_rows)::BIGINT AS table_rows
FROM padded
