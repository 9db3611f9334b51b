SELECT 'generation' AS question, creature_generation AS label, NULL::BIGINT AS creature_id,
    n AS amount
FROM {{count_by_generation}}
UNION ALL SELECT 'habitat', creature_habitat, NULL, n FROM {{count_by_habitat}}
UNION ALL SELECT 'type', creature_types, NULL, n FROM {{type_distribution}}
UNION ALL SELECT 'moves', creature_name, creature_id, n FROM {{moves_per_creature}}
UNION ALL SELECT 'tallest', creature_name, id, creature_height FROM {{tallest_creatures}}
UNION ALL SELECT 'heaviest', creature_name, id, creature_weight FROM {{heaviest_creatures}}
