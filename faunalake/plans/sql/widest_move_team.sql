WITH RECURSIVE known AS (
    SELECT learner, list(move_id) AS moves FROM {{movesets}}
    WHERE learner IN (SELECT name FROM creature_info) GROUP BY ALL
),
team (pick_no, creature_name, n_new_moves, covered) AS (
    SELECT 0, NULL::VARCHAR, 0::BIGINT, []::BIGINT[]
    UNION ALL (
        SELECT pick_no + 1, learner, len(list_distinct(covered || moves)) - len(covered) AS gain,
            list_distinct(covered || moves)
        FROM team JOIN known ON NOT list_has_all(covered, moves)
        WHERE pick_no < 6
        ORDER BY gain DESC, learner LIMIT 1
    )
)
SELECT pick_no, creature_name, n_new_moves, len(covered) AS n_covered FROM team WHERE pick_no > 0
