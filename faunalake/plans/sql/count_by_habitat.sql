SELECT creature_habitat, count(DISTINCT creature_id) AS n FROM {{stg_habitats}} GROUP BY ALL
