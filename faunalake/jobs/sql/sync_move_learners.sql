WITH crawl AS MATERIALIZED (
    SELECT * FROM {{checked_responses}}
    WHERE resource = 'move' AND crawl_date = (SELECT max(crawl_date) FROM api_responses)
),
latest AS (
    SELECT * FROM crawl WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
),
listed AS (
    SELECT DISTINCT url_id AS move_id, unnest(doc ->> '$.learned_by_creature[*].name') AS learner
    FROM latest
),
complete AS (
    SELECT url_id FROM crawl GROUP BY ALL HAVING bool_and(url IN (SELECT url FROM latest))
)
SELECT move_id, learner AS learned_by_creature,
    CASE
        WHEN stored.move_id IS NULL THEN 'inserted'
        WHEN listed.move_id IS NOT NULL THEN 'unchanged'
        WHEN stored.move_id IN (SELECT url_id FROM complete) THEN 'deleted'
        ELSE 'retained'
    END AS outcome
FROM {{movesets}} stored FULL JOIN listed USING (move_id, learner)
WHERE learner IS NOT NULL
