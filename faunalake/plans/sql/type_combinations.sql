WITH typed AS {{creature_types}},
combinations AS (
    SELECT a.type_name AS type_a, b.type_name AS type_b
    FROM typed a JOIN typed b ON a.creature_id = b.creature_id AND a.type_name < b.type_name
    UNION ALL
    SELECT min(type_name), NULL FROM typed GROUP BY creature_id HAVING count(*) = 1
)
SELECT type_a, type_b, count(*) AS n,
    count(*) / (SELECT count(DISTINCT creature_id) FROM typed) AS share
FROM combinations GROUP BY type_a, type_b
