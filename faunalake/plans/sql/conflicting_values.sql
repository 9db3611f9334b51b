SELECT table_name, id, attribute, count(*) AS n_values, bool_or(cell IS NULL) AS has_null
FROM (
    SELECT DISTINCT table_name, id, if(column_name = 'base_stat', stat, column_name) AS attribute, cell
    FROM {{warehouse_cells}}
    WHERE column_name IN ('name', 'height', 'weight', 'move_name', 'move_accuracy', 'base_stat')
)
WHERE id IS NOT NULL AND attribute IS NOT NULL
GROUP BY ALL HAVING count(*) > 1
