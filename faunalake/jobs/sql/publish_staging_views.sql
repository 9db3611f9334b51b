WITH ids (view_name, ids) AS (
    SELECT 'stg_types', list(id) FROM {{stg_types}}
    UNION ALL SELECT 'stg_physical_stats', list(id) FROM {{stg_physical_stats}}
    UNION ALL SELECT 'stg_generations', list(creature_id) FROM {{stg_generations}}
    UNION ALL SELECT 'stg_habitats', list(creature_id) FROM {{stg_habitats}}
    UNION ALL SELECT 'stg_moves', list(creature_id) FROM {{stg_moves}}
    UNION ALL SELECT 'stg_stats', list(creature_id) FROM {{stg_stats}}
)
SELECT view_name, coalesce(len(ids), 0) AS n_rows, coalesce(len(list_distinct(ids)), 0) AS n_creatures,
    least(n_rows, 100) AS preview_rows,
    list_max(list_sort(ids, 'ASC', 'NULLS FIRST')[:100]) AS preview_last_id
FROM ids
