WITH api_responses AS (SELECT DISTINCT * FROM main.api_responses)
SELECT response_id, table_name, count(*) AS n_rows, count(DISTINCT creature_name) AS n_names
FROM {{flat_rows}} GROUP BY ALL
