WITH latest AS (
    SELECT response_id FROM {{usable_responses}}
    QUALIFY row_number() OVER (PARTITION BY crawl_date, url ORDER BY fetched_at DESC, response_id DESC) = 1
),
expected AS (
    SELECT DISTINCT crawl_date,
        unnest((SELECT list(table_name) FROM {{warehouse_tables}})) AS table_name
    FROM main.api_responses
),
api_responses AS (SELECT DISTINCT * FROM main.api_responses SEMI JOIN latest USING (response_id))
SELECT crawl_date, table_name, count(response_id) AS n_rows, count(DISTINCT creature_name) AS n_names
FROM expected LEFT JOIN {{flat_rows}} USING (crawl_date, table_name) GROUP BY ALL
