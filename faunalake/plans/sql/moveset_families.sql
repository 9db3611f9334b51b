WITH RECURSIVE alike AS MATERIALIZED (
    SELECT * FROM {{moveset_overlaps}} WHERE 5 * n_shared >= 3 * n_either
),
links AS (SELECT name_a, name_b FROM alike UNION ALL SELECT name_b, name_a FROM alike),
reached (creature_name, other) AS (
    SELECT learner, learner FROM {{movesets}}
    UNION
    SELECT name_b, other FROM reached JOIN links ON name_a = creature_name WHERE other < name_b
)
SELECT *, count(*) OVER (PARTITION BY family_name) AS family_size
FROM (SELECT creature_name, min(other) AS family_name FROM reached GROUP BY ALL)
