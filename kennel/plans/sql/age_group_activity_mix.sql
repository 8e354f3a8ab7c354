SELECT owner_age_group, activity_type, count,
       count / sum(count) OVER (PARTITION BY owner_age_group) AS share
FROM (SELECT owner_age_group, activity_type, count(*) AS count FROM entries GROUP BY 1, 2)
