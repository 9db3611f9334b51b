WITH latest AS (
    SELECT * FROM {{creature_documents}} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at DESC, response_id DESC) = 1
),
typed AS (SELECT id, unnest(if(len(type_names) = 0, [NULL], type_names)) AS creature_types FROM latest)
SELECT *, n / sum(n) OVER ()::DOUBLE AS share
FROM (SELECT creature_types, count(DISTINCT id) AS n FROM typed GROUP BY ALL)
