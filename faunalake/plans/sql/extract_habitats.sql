SELECT label AS habitat, creature_name
FROM {{flat_rows}} WHERE table_name = 'creature_habitats'
