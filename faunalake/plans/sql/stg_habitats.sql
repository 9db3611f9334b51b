SELECT DISTINCT id AS creature_id, habitat AS creature_habitat, creature_name
FROM creature_habitats JOIN creature_info ON creature_name = name
