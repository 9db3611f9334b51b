-- Usable creature responses, copies once, with the body's fields.
SELECT DISTINCT response_id, crawl_date, fetched_at,
    (doc ->> '$.id')::BIGINT AS id,
    doc ->> '$.name' AS name,
    (doc ->> '$.height')::BIGINT AS height,
    (doc ->> '$.weight')::BIGINT AS weight,
    list_transform(json_extract(doc, '$.types[*]'), lambda x: x ->> '$.type.name') AS type_names,
    list_transform(json_extract(doc, '$.stats[*]'), lambda x: {
        'name': x ->> '$.stat.name', 'base_stat': (x ->> '$.base_stat')::BIGINT}) AS stats
FROM {{usable_responses}}
WHERE resource = 'creature'
