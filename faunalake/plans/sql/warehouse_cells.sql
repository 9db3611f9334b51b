-- Every cell of the five tables as text, with its magnitude: a number's value or a text's length.
WITH cells AS (
    SELECT 'creature_info' AS table_name, id, NULL AS stat,
        unnest(['id', 'name', 'height', 'weight', 'types']) AS column_name,
        unnest([id::VARCHAR, name, height::VARCHAR, weight::VARCHAR, types]) AS cell
    FROM creature_info
    UNION ALL
    SELECT 'creature_generations', NULL, NULL,
        unnest(['generation_name', 'creature_name']), unnest([generation_name, creature_name])
    FROM creature_generations
    UNION ALL
    SELECT 'creature_habitats', NULL, NULL,
        unnest(['habitat', 'creature_name']), unnest([habitat, creature_name])
    FROM creature_habitats
    UNION ALL
    SELECT 'creature_moves', move_id, NULL,
        unnest(['learned_by_creature', 'move_id', 'move_name', 'move_accuracy']),
        unnest([learned_by_creature, move_id::VARCHAR, move_name,
            if(isnan(move_accuracy), NULL, move_accuracy)::VARCHAR])
    FROM creature_moves
    UNION ALL
    SELECT 'creature_base_stats', id, base_stat_name,
        unnest(['id', 'creature_name', 'base_stat_name', 'base_stat']),
        unnest([id::VARCHAR, creature_name, base_stat_name, base_stat::VARCHAR])
    FROM creature_base_stats
)
SELECT *,
    CASE WHEN column_name IN ('id', 'height', 'weight', 'move_id', 'move_accuracy', 'base_stat')
        THEN cell::DOUBLE ELSE length(cell) END AS magnitude
FROM cells
