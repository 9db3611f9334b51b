WITH documents AS (
    SELECT split_part(url, '/', 5) AS endpoint, doc
    FROM {{checked_responses}} WHERE status = 200 AND json_type(doc) = 'OBJECT'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
), picked (table_name, doc, label, amount) AS (
    SELECT 'type_slots', doc, item -> '$.type.name', item -> '$.slot'
    FROM (SELECT *, unnest(doc -> '$.types[*]') AS item FROM documents WHERE endpoint = 'creature')
    UNION ALL
    SELECT 'move_links', doc, item -> '$.url', doc -> '$.charges'
    FROM (
        SELECT *, unnest(doc -> '$.learned_by_creature[*]') AS item
        FROM documents WHERE endpoint = 'move'
    )
    UNION ALL
    SELECT 'traits', doc, NULL, NULL FROM documents WHERE endpoint = 'trait'
)
SELECT table_name,
    if(json_type(doc, '$.id') LIKE '%BIGINT', try_cast(doc ->> '$.id' AS BIGINT), NULL) AS id,
    if(json_type(doc, '$.name') = 'VARCHAR', doc ->> '$.name', NULL) AS name,
    if(json_type(label) = 'VARCHAR', label ->> '$', NULL) AS label,
    if(json_type(amount) LIKE '%BIGINT', try_cast(amount AS BIGINT), NULL) AS amount
FROM picked
