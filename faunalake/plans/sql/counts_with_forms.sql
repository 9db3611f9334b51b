WITH members (question, label, species_name) AS (
    SELECT 'generation', * FROM creature_generations
    UNION ALL SELECT 'habitat', * FROM creature_habitats
)
SELECT question, label,
    count(DISTINCT creature_id) FILTER (creature_name = species_name) AS n_exact,
    count(DISTINCT creature_id) AS n_with_forms
FROM members JOIN {{resolve_species_forms}} USING (species_name)
GROUP BY ALL
