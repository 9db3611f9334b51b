WITH written AS (
    SELECT coalesce(array_to_string(string_split(object_path, '/')[:-2], '/'), '') AS folder,
        split_part(string_split(object_path, '/')[-1], '.', 1) AS table_name,
        max(written_at) AS last_written_at
    FROM lake_objects GROUP BY ALL
),
expected AS (
    SELECT DISTINCT folder, unnest((SELECT list(table_name) FROM {{warehouse_tables}})) AS table_name
    FROM written SEMI JOIN {{warehouse_tables}} USING (table_name)
),
aged AS (
    SELECT *,
        ((SELECT epoch_us(max(written_at)) FROM lake_objects) - epoch_us(last_written_at)) // 1000000
            AS age_seconds
    FROM expected LEFT JOIN written USING (folder, table_name)
)
SELECT *,
    CASE WHEN age_seconds IS NULL THEN 'missing' WHEN age_seconds > 21600 THEN 'stale' ELSE 'fresh' END
        AS verdict
FROM aged
