SELECT table_name, unnest(names) AS column_name FROM (VALUES
    ('creature_info', ['id', 'name', 'height', 'weight', 'types']),
    ('creature_generations', ['generation_name', 'creature_name']),
    ('creature_moves', ['learned_by_creature', 'move_id', 'move_name', 'move_accuracy']),
    ('creature_habitats', ['habitat', 'creature_name']),
    ('creature_base_stats', ['id', 'creature_name', 'base_stat_name', 'base_stat'])
) AS declared (table_name, names)
