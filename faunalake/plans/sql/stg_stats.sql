SELECT DISTINCT creature_info.id AS creature_id, name AS creature_generation,
    base_stat_name, base_stat AS base_stat_value
FROM creature_base_stats JOIN creature_info ON creature_name = name
