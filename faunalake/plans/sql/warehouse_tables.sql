SELECT table_name, count(*)::INT AS n_columns FROM {{warehouse_columns}} GROUP BY ALL
