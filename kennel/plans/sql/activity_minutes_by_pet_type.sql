WITH e AS (
  SELECT c.pet_type, c.activity_type,
         CASE WHEN regexp_matches(trim(c.duration_minutes, ' ' || chr(9) || chr(10) || chr(13)),
                                  '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$')
              THEN TRY_CAST(trim(c.duration_minutes, ' ' || chr(9) || chr(10) || chr(13)) AS DOUBLE) END AS minutes
  FROM entries c WHERE c.activity_type <> 'Health')
SELECT pet_type, activity_type, count(*) AS entries, count(minutes) AS timed,
       sum(minutes) AS total_minutes, sum(minutes) / nullif(count(minutes), 0) AS avg_minutes
FROM e GROUP BY 1, 2
