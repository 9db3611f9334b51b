SELECT table_name, cell AS creature_name, count(*) AS n_rows
FROM {{warehouse_cells}} ANTI JOIN creature_info ON cell = name
WHERE column_name IN ('creature_name', 'learned_by_creature')
GROUP BY ALL
