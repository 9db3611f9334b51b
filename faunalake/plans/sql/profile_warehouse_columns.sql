SELECT table_name, column_name, count(cells.table_name) AS n_rows,
    count(cells.table_name) - count(cell) AS n_nulls, count(DISTINCT cell) AS n_distinct,
    min(magnitude) AS lowest, max(magnitude) AS highest
FROM {{warehouse_columns}} LEFT JOIN {{warehouse_cells}} cells USING (table_name, column_name)
GROUP BY ALL
