SELECT move_id, min(move_name) AS move_name, count(DISTINCT learned_by_creature) AS n_learners,
    n_learners / (SELECT nullif(count(DISTINCT learned_by_creature), 0) FROM creature_moves) AS share,
    min(move_accuracy) FILTER (NOT isnan(move_accuracy)) AS min_accuracy,
    max(move_accuracy) FILTER (NOT isnan(move_accuracy)) AS max_accuracy
FROM creature_moves GROUP BY move_id
