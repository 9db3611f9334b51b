SELECT creature_id, creature_name, count(DISTINCT creature_move) AS n FROM {{stg_moves}} GROUP BY ALL
