WITH marked AS (
    SELECT *,
        (name, height, weight) IS DISTINCT FROM
            lag((name, height, weight)) OVER (PARTITION BY id ORDER BY fetched_at, response_id) AS opens
    FROM {{creature_documents}} WHERE id IS NOT NULL
),
numbered AS (
    SELECT *, count_if(opens) OVER (PARTITION BY id ORDER BY fetched_at, response_id)::INT AS version_no
    FROM marked
)
SELECT id, version_no, name, height, weight, min(fetched_at) AS valid_from,
    lead(min(fetched_at)) OVER (PARTITION BY id ORDER BY version_no) AS valid_to,
    count(*) AS n_responses
FROM numbered GROUP BY id, version_no, name, height, weight
