SELECT DISTINCT id AS creature_id, generation_name AS creature_generation, creature_name
FROM creature_generations JOIN creature_info ON creature_name = name
