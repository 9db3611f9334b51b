SELECT type_name, creature_id, total,
    rank() OVER (PARTITION BY type_name ORDER BY total DESC)::INT AS place
FROM {{stat_profiles}} JOIN {{creature_types}} USING (creature_id)
QUALIFY place <= 5
