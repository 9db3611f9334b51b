SELECT DISTINCT id, name AS creature_name, types AS creature_types FROM creature_info
