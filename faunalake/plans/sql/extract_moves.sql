SELECT creature_name AS learned_by_creature, id AS move_id, label AS move_name, move_accuracy
FROM {{flat_rows}} WHERE table_name = 'creature_moves'
