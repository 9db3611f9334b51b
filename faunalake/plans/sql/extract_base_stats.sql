SELECT id, creature_name, label AS base_stat_name, base_stat
FROM {{flat_rows}} WHERE table_name = 'creature_base_stats'
