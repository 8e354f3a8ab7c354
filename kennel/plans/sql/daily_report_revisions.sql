WITH nights AS (
    SELECT date, drop_date, count(*) AS new_entries
    FROM unified l JOIN users u ON u.pet_id = l.pet_id WHERE date IS NOT NULL GROUP BY date, drop_date)
SELECT date, drop_date, row_number() OVER w AS revision, new_entries, sum(new_entries) OVER w AS entries
FROM nights WINDOW w AS (PARTITION BY date ORDER BY drop_date)
