-- Every archived response with its parsed body, its url id and why it is unusable, if it is.
WITH parsed AS (
    SELECT *,
        CASE WHEN json_valid(body) THEN body::JSON END AS doc,
        CASE WHEN regexp_full_match(string_split(url, '/')[-2], '[0-9]{1,18}')
            THEN string_split(url, '/')[-2]::BIGINT END AS url_id,
        CASE resource
            WHEN 'creature' THEN ['height', 'id', 'name', 'stats', 'types', 'weight']
            WHEN 'generation' THEN ['creature_species']
            WHEN 'move' THEN ['accuracy', 'learned_by_creature', 'name']
            WHEN 'habitat' THEN ['creature_species', 'name']
        END AS required
    FROM api_responses
),
kinds AS (
    SELECT *,
        list_filter(required, lambda key: NOT list_contains(json_keys(doc), key)) AS absent,
        CASE resource
            WHEN 'creature' THEN [json_type(doc, '$.types'), json_type(doc, '$.stats')]
            WHEN 'move' THEN [json_type(doc, '$.learned_by_creature')]
            ELSE [json_type(doc, '$.creature_species')]
        END AS lists,
        CASE resource
            WHEN 'creature' THEN json_type(doc, '$.types[*]') || json_type(doc, '$.types[*].type')
                || json_type(doc, '$.stats[*]') || json_type(doc, '$.stats[*].stat')
            WHEN 'move' THEN json_type(doc, '$.learned_by_creature[*]')
            ELSE json_type(doc, '$.creature_species[*]')
        END AS objects,
        CASE resource
            WHEN 'creature' THEN [json_type(doc, '$.name')]
                || json_type(doc, '$.types[*].type.name') || json_type(doc, '$.stats[*].stat.name')
            WHEN 'move' THEN [json_type(doc, '$.name')]
                || json_type(doc, '$.learned_by_creature[*].name')
            WHEN 'habitat' THEN [json_type(doc, '$.name')]
                || json_type(doc, '$.creature_species[*].name')
            ELSE json_type(doc, '$.creature_species[*].name')
        END AS texts,
        CASE resource
            WHEN 'creature' THEN [doc -> '$.id', doc -> '$.height', doc -> '$.weight']
                || json_extract(doc, '$.stats[*].base_stat')
            ELSE []
        END AS integers,
        CASE resource WHEN 'move' THEN [json_type(doc, '$.accuracy')] ELSE [] END AS numbers
    FROM parsed
)
SELECT * EXCLUDE (required, absent, lists, objects, texts, integers, numbers),
    CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN status <> 200 THEN 'bad_status'
        WHEN required IS NULL THEN 'unknown_resource'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
        WHEN len(absent) > 0 THEN 'missing_key'
        WHEN NOT list_has_all(['ARRAY'], lists)
            OR NOT list_has_all(['OBJECT', 'NULL'], objects)
            OR NOT list_has_all(['VARCHAR', 'NULL'], texts)
            OR NOT list_has_all(['BIGINT', 'UBIGINT', 'DOUBLE', 'NULL'], numbers)
            OR len(list_filter(integers, lambda x: json_type(x) <> 'NULL' AND (
                json_type(x) NOT IN ('BIGINT', 'UBIGINT') OR try_cast(x AS BIGINT) IS NULL))) > 0
            THEN 'wrong_type'
        WHEN resource = 'move' AND url_id IS NULL THEN 'bad_url'
    END AS reason,
    CASE WHEN reason = 'missing_key' THEN array_to_string(absent, ',') END AS missing_keys
FROM kinds
