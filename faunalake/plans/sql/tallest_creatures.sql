SELECT DISTINCT id, name AS creature_name, height AS creature_height
FROM creature_info WHERE height = (SELECT max(height) FROM creature_info)
