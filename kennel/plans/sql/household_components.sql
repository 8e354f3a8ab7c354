WITH RECURSIVE
edges AS (SELECT DISTINCT owner_id, pet_id FROM users WHERE owner_id IS NOT NULL AND pet_id IS NOT NULL),
links AS (SELECT DISTINCT a.owner_id AS o1, b.owner_id AS o2 FROM edges a JOIN edges b USING (pet_id)),
reach(o, r) AS (
    SELECT o1, o2 FROM links
    UNION
    SELECT reach.o, links.o2 FROM reach JOIN links ON reach.r = links.o1),
owners AS (SELECT DISTINCT owner_id FROM users WHERE owner_id IS NOT NULL),
hh AS (SELECT owners.owner_id, coalesce(min(reach.r), owners.owner_id) AS household_id
       FROM owners LEFT JOIN reach ON reach.o = owners.owner_id GROUP BY owners.owner_id),
sizes AS (SELECT household_id, count(*) AS household_owners FROM hh GROUP BY 1),
pets AS (SELECT hh.household_id, count(DISTINCT edges.pet_id) AS household_pets
         FROM hh JOIN edges USING (owner_id) GROUP BY 1)
SELECT hh.owner_id, hh.household_id, sizes.household_owners, coalesce(pets.household_pets, 0) AS household_pets
FROM hh JOIN sizes USING (household_id) LEFT JOIN pets USING (household_id)
