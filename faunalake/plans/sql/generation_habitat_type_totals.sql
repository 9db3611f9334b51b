SELECT grouping(generation_name, habitat, types)::INT AS rolled_up,
    generation_name, habitat, types AS type_name, count(DISTINCT id) AS n
FROM creature_info
LEFT JOIN creature_generations g ON g.creature_name = name
LEFT JOIN creature_habitats h ON h.creature_name = name
WHERE id IS NOT NULL
GROUP BY CUBE (generation_name, habitat, types)
HAVING n > 0
