SELECT DISTINCT id AS creature_id, types AS type_name
FROM creature_info WHERE id IS NOT NULL AND types IS NOT NULL
