WITH species AS (
    SELECT creature_name AS species FROM creature_generations
    UNION SELECT creature_name FROM creature_habitats
)
SELECT id AS creature_id, name AS creature_name, max_by(species, length(species)) AS species_name,
    CASE WHEN species_name IS NULL THEN 'none' WHEN species_name = name THEN 'exact' ELSE 'form' END
        AS match_kind
FROM (SELECT DISTINCT id, name FROM creature_info WHERE id IS NOT NULL AND name IS NOT NULL)
LEFT JOIN species ON species <> '' AND starts_with(name || '-', species || '-')
GROUP BY id, name
