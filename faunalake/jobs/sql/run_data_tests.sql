WITH grains (view_name, id, detail) AS (
    SELECT 'stg_types', id, creature_types FROM {{stg_types}}
    UNION ALL SELECT 'stg_physical_stats', id, NULL FROM {{stg_physical_stats}}
    UNION ALL SELECT 'stg_generations', creature_id, NULL FROM {{stg_generations}}
    UNION ALL SELECT 'stg_habitats', creature_id, NULL FROM {{stg_habitats}}
    UNION ALL SELECT 'stg_moves', creature_id, creature_move FROM {{stg_moves}}
    UNION ALL SELECT 'stg_stats', creature_id, base_stat_name FROM {{stg_stats}}
), judged AS (
    SELECT view_name, MAP {
        'not_null': id IS NULL,
        'unique': count(*) OVER (PARTITION BY view_name, id, detail) > 1,
        'accepted_values': detail NOT IN ('vigor', 'strike', 'guard', 'focus', 'ward', 'pace'),
        'relationship': id IS NOT NULL
            AND NOT bool_or(view_name = 'stg_generations') OVER (PARTITION BY id)
    } AS fails
    FROM grains
), declared (view_name, test_name) AS (
    SELECT 'stg_' || suffix, unnest(['not_null', 'unique'])
    FROM unnest(['types', 'physical_stats', 'generations', 'habitats', 'moves', 'stats']) AS t (suffix)
    UNION ALL VALUES ('stg_stats', 'accepted_values'), ('stg_physical_stats', 'relationship')
)
SELECT view_name, test_name, count(fails) AS n_rows,
    count(*) FILTER (fails[test_name]) AS n_failed, n_failed = 0 AS passed
FROM declared LEFT JOIN judged USING (view_name)
GROUP BY view_name, test_name
