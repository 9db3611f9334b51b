SELECT DISTINCT id, name AS creature_name, weight AS creature_weight
FROM creature_info WHERE weight = (SELECT max(weight) FROM creature_info)
