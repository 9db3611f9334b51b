-- The keys are those of a first run, which numbers names and members in order from 1.
WITH pairs (dimension, creature_name, member, amount) AS (
    SELECT 'type', name, types, NULL::DOUBLE FROM creature_info
    UNION ALL SELECT 'generation', creature_name, generation_name, NULL FROM creature_generations
    UNION ALL SELECT 'habitat', creature_name, habitat, NULL FROM creature_habitats
    UNION ALL SELECT 'move', learned_by_creature, move_id::VARCHAR, move_accuracy FROM creature_moves
    UNION ALL SELECT 'stat', creature_name, base_stat_name, base_stat FROM creature_base_stats
)
SELECT dimension, creature_name, member,
    dense_rank() OVER (ORDER BY creature_name NULLS LAST) AS creature_key,
    dense_rank() OVER (PARTITION BY dimension ORDER BY member NULLS LAST) AS member_key,
    bool_or(dimension = 'type') OVER (PARTITION BY creature_name) AS in_info,
    max(amount) FILTER (NOT isnan(amount)) AS amount
FROM pairs
GROUP BY dimension, creature_name, member
QUALIFY creature_name IS NOT NULL AND member IS NOT NULL
