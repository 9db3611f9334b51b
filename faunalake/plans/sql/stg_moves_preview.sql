SELECT * FROM {{stg_moves}}
ORDER BY creature_id NULLS FIRST, move_accuracy, creature_name, creature_move NULLS FIRST
LIMIT 100
