WITH creatures AS (
    SELECT id AS creature_id,
        list_sort(list_distinct(list(name))) AS creature_names,
        list_sort(list_distinct(list(types))) AS type_names,
        max(height) AS height, max(weight) AS weight
    FROM creature_info WHERE id IS NOT NULL GROUP BY ALL
),
generations AS (
    SELECT creature_id, list_sort(list_distinct(list(creature_generation))) AS generations
    FROM {{stg_generations}} GROUP BY ALL
),
habitats AS (
    SELECT creature_id, list_sort(list_distinct(list(creature_habitat))) AS habitats
    FROM {{stg_habitats}} GROUP BY ALL
),
moves AS (
    SELECT id AS creature_id, count(DISTINCT move_id) AS n_moves
    FROM creature_moves JOIN creature_info ON learned_by_creature = name GROUP BY ALL
),
totals AS (
    SELECT creature_id, sum(best)::BIGINT AS stat_total
    FROM (
        SELECT creature_id, base_stat_name, max(base_stat_value) AS best
        FROM {{stg_stats}} WHERE base_stat_name IS NOT NULL GROUP BY ALL
    )
    GROUP BY ALL
)
SELECT creatures.*, coalesce(generations.generations, []) AS generations,
    coalesce(habitats.habitats, []) AS habitats, coalesce(n_moves, 0) AS n_moves, stat_total
FROM creatures
LEFT JOIN generations USING (creature_id)
LEFT JOIN habitats USING (creature_id)
LEFT JOIN moves USING (creature_id)
LEFT JOIN totals USING (creature_id)
