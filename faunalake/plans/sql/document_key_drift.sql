WITH documents AS (
    SELECT *, count(*) OVER (PARTITION BY crawl_date, resource) AS n_all
    FROM (
        SELECT DISTINCT response_id, crawl_date, resource, doc
        FROM {{checked_responses}} WHERE status = 200 AND json_type(doc) = 'OBJECT'
    )
),
counts AS (
    SELECT crawl_date, resource, n_all, member.key AS json_key,
        CASE
            WHEN member.type = 'VARCHAR' THEN 'string'
            WHEN member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(member.type)
        END AS value_kind,
        count(DISTINCT response_id) AS n_documents
    FROM documents, LATERAL json_each(doc) AS member
    GROUP BY ALL
)
SELECT * EXCLUDE (n_all), n_documents / n_all AS share,
    min(crawl_date) OVER (PARTITION BY resource, json_key, value_kind) AS first_seen
FROM counts
