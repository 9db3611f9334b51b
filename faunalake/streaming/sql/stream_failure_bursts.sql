WITH marked AS (
    SELECT *,
        epoch_us(fetched_at) - lag(epoch_us(fetched_at)) OVER (PARTITION BY url ORDER BY fetched_at)
            >= 300000000 AS opens
    FROM (SELECT DISTINCT * EXCLUDE (body) FROM api_responses WHERE status IS DISTINCT FROM 200)
),
numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY url ORDER BY fetched_at) AS burst FROM marked
)
SELECT url, min(fetched_at) AS started_at, max(fetched_at) AS ended_at, count(*) AS n_failures,
    count(*) FILTER (status IS NULL) AS n_no_answer
FROM numbered GROUP BY url, burst HAVING count(*) >= 2
