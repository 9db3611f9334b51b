-- For each crawl and url, the first response with a status, if it came within four attempts.
SELECT * FROM (
    SELECT *,
        row_number() OVER (PARTITION BY crawl_date, url ORDER BY fetched_at, response_id) AS attempt
    FROM (SELECT DISTINCT * FROM api_responses)
)
WHERE attempt <= 4 AND status IS NOT NULL
QUALIFY attempt = min(attempt) OVER (PARTITION BY crawl_date, url)
