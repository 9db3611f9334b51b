WITH learners AS (
    SELECT *, count(*) OVER (PARTITION BY move_id) AS n_learners
    FROM (
        SELECT DISTINCT id AS creature_id, move_id
        FROM creature_moves JOIN creature_info ON learned_by_creature = name WHERE id IS NOT NULL
    )
),
counts AS (
    SELECT type_name, move_id, n_learners, count(*) AS n_of_type
    FROM learners JOIN {{creature_types}} USING (creature_id) GROUP BY ALL
)
SELECT type_name, move_id,
    row_number() OVER (PARTITION BY type_name ORDER BY n_of_type DESC, n_learners, move_id)::INT
        AS place,
    n_of_type, n_learners
FROM counts WHERE 2 * n_of_type > n_learners
QUALIFY place <= 5
