SELECT DISTINCT id, name AS creature_name, height AS creature_height, weight AS creature_weight
FROM creature_info
