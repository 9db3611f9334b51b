WITH usable AS MATERIALIZED {{usable_responses}}
SELECT DISTINCT * FROM (
    SELECT response_id, 'name' AS field_name, resource, name AS listed_value,
        doc ->> '$.name' AS body_value
    FROM usable WHERE json_type(doc, '$.name') IN ('VARCHAR', 'NULL')
    UNION ALL
    SELECT response_id, 'id', resource, url_id::VARCHAR, doc ->> '$.id'
    FROM usable
    WHERE json_type(doc, '$.id') = 'NULL' OR (
        json_type(doc, '$.id') IN ('BIGINT', 'UBIGINT')
        AND try_cast(doc ->> '$.id' AS BIGINT) IS NOT NULL)
)
WHERE listed_value IS DISTINCT FROM body_value
