SELECT label AS generation_name, creature_name
FROM {{flat_rows}} WHERE table_name = 'creature_generations'
