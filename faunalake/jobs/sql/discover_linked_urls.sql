WITH documents AS MATERIALIZED (
    SELECT url, doc FROM {{usable_responses}}
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
), links AS (
    SELECT node.value ->> '$' AS url, count(DISTINCT documents.url) AS n_documents,
        min(documents.url) AS first_source
    FROM documents, LATERAL json_tree(doc) AS node
    WHERE node.key = 'url' AND node.type = 'VARCHAR'
    GROUP BY 1
)
SELECT url, n_documents, first_source, count(DISTINCT response_id) AS n_responses
FROM links ANTI JOIN documents USING (url) LEFT JOIN api_responses USING (url)
WHERE url <> ''
GROUP BY ALL
