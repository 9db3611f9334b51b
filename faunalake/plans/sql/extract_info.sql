SELECT id, creature_name AS name, height, weight, label AS types
FROM {{flat_rows}} WHERE table_name = 'creature_info'
