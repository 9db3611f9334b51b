WITH copies (table_name, n) AS (
    SELECT 'creature_info', count(*) FROM creature_info t GROUP BY t
    UNION ALL SELECT 'creature_generations', count(*) FROM creature_generations t GROUP BY t
    UNION ALL SELECT 'creature_moves', count(*) FROM creature_moves t GROUP BY t
    UNION ALL SELECT 'creature_habitats', count(*) FROM creature_habitats t GROUP BY t
    UNION ALL SELECT 'creature_base_stats', count(*) FROM creature_base_stats t GROUP BY t
)
SELECT table_name, coalesce(sum(n), 0)::BIGINT AS rows_before, count(n) AS rows_after,
    count(*) FILTER (n > 1) AS n_repeated, coalesce(max(n), 0) AS max_copies
FROM {{warehouse_tables}} LEFT JOIN copies USING (table_name) GROUP BY ALL
