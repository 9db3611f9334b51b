-- The rows that every usable response gives the five tables, under common column names.
WITH usable AS MATERIALIZED {{usable_responses}},
lists (resource, table_name, path, keeps_empty) AS (VALUES
    ('creature', 'creature_info', '$.types', true),
    ('creature', 'creature_base_stats', '$.stats', false),
    ('generation', 'creature_generations', '$.creature_species', true),
    ('habitat', 'creature_habitats', '$.creature_species', false),
    ('move', 'creature_moves', '$.learned_by_creature', false)
),
documents AS (
    SELECT response_id, crawl_date, url, fetched_at, resource, table_name, name, url_id, keeps_empty,
        json_extract_string(doc, ['$.id', '$.name', '$.height', '$.weight', '$.accuracy']) AS top,
        json_extract(doc, path)::JSON[] AS members
    FROM usable JOIN lists USING (resource)
),
elements AS (
    SELECT * EXCLUDE (members),
        unnest(CASE WHEN keeps_empty AND len(members) = 0 THEN [NULL] ELSE members END) AS member
    FROM documents
)
SELECT response_id, crawl_date, url, fetched_at, table_name,
    CASE resource WHEN 'creature' THEN top[1]::BIGINT WHEN 'move' THEN url_id END AS id,
    CASE resource WHEN 'creature' THEN top[2] ELSE member ->> '$.name' END AS creature_name,
    CASE table_name
        WHEN 'creature_info' THEN member ->> '$.type.name'
        WHEN 'creature_base_stats' THEN member ->> '$.stat.name'
        WHEN 'creature_generations' THEN name
        ELSE top[2]
    END AS label,
    CASE table_name WHEN 'creature_info' THEN top[3]::BIGINT END AS height,
    CASE table_name WHEN 'creature_info' THEN top[4]::BIGINT END AS weight,
    CASE table_name WHEN 'creature_base_stats' THEN (member ->> '$.base_stat')::BIGINT END AS base_stat,
    CASE table_name WHEN 'creature_moves' THEN top[5]::DOUBLE END AS move_accuracy
FROM elements
