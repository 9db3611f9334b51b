WITH named AS (
    SELECT *, split_part(string_split(object_path, '/')[-1], '.', 1) AS table_name FROM lake_objects
)
SELECT object_path, version_id, size_bytes, table_name,
    'warehouse.' || known.table_name AS destination
FROM named LEFT JOIN {{warehouse_tables}} known USING (table_name)
QUALIFY row_number() OVER (PARTITION BY object_path ORDER BY written_at DESC, version_id DESC) = 1
