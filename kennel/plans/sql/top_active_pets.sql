WITH p AS (SELECT pet_id, count(*) AS entries,
                  count(DISTINCT owner_id) + max(CASE WHEN owner_id IS NULL THEN 1 ELSE 0 END) AS owners,
                  min(pet_type) AS pet_type
           FROM entries GROUP BY pet_id),
r AS (SELECT *, rank() OVER (ORDER BY entries DESC)::INTEGER AS rank FROM p)
SELECT rank, pet_id, entries, owners, pet_type FROM r WHERE rank <= 10
