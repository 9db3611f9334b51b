SELECT creature_generation, count(DISTINCT creature_id) AS n FROM {{stg_generations}} GROUP BY ALL
