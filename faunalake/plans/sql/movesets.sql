SELECT DISTINCT learned_by_creature AS learner, move_id
FROM creature_moves WHERE learned_by_creature IS NOT NULL
