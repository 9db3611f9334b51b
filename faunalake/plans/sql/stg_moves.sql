SELECT DISTINCT id AS creature_id, name AS creature_name, move_name AS creature_move, move_accuracy
FROM creature_moves JOIN creature_info ON learned_by_creature = name
WHERE NOT isnan(move_accuracy)
