SELECT table_name, n_columns, rows_before AS rows_after_first, 2 * rows_before AS rows_after_second,
    rows_after AS distinct_rows
FROM {{warehouse_tables}} JOIN {{compact_warehouse_tables}} USING (table_name)
