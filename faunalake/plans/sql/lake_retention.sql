WITH versions AS (
    SELECT coalesce(array_to_string(string_split(object_path, '/')[:-2], '/'), '') AS folder,
        coalesce(size_bytes, 0) AS bytes,
        version_id IN (SELECT version_id FROM {{route_lake_objects}}) AS is_current,
        written_at + INTERVAL 720 HOURS <= max(written_at) OVER () + INTERVAL 168 HOURS AS expiring
    FROM lake_objects
)
SELECT folder,
    count(*) FILTER (is_current) AS n_objects,
    count(*) FILTER (is_current AND expiring) AS n_expiring,
    sum(if(is_current, bytes, 0))::BIGINT AS current_bytes,
    sum(if(is_current, 0, bytes))::BIGINT AS superseded_bytes
FROM versions GROUP BY ALL
