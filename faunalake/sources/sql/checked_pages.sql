-- Every listing page, copies once, with its parsed body and why it is unusable, if it is.
SELECT *,
    CASE
        WHEN status IS NULL THEN 'no_answer'
        WHEN status <> 200 THEN 'bad_status'
        WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'not_json_object'
        WHEN json_type(doc, '$.results') IS NULL THEN 'missing_key'
        WHEN json_type(doc, '$.results') <> 'ARRAY'
            OR NOT list_has_all(['OBJECT', 'NULL'], json_type(doc, '$.results[*]'))
            OR NOT list_has_all(['VARCHAR', 'NULL'],
                json_type(doc, '$.results[*].name') || json_type(doc, '$.results[*].url'))
            THEN 'wrong_type'
    END AS reason
FROM (SELECT DISTINCT *, CASE WHEN json_valid(body) THEN body::JSON END AS doc FROM api_listings)
