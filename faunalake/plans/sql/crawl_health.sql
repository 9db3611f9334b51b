WITH responses AS (
    SELECT *,
        count(elapsed_ms) OVER (PARTITION BY crawl_date, resource ORDER BY elapsed_ms) AS n_at_most,
        count(elapsed_ms) OVER (PARTITION BY crawl_date, resource) AS n_timed
    FROM (SELECT DISTINCT * EXCLUDE (body, doc) FROM {{checked_responses}})
)
SELECT crawl_date, resource, count(*) AS n_requests, count(DISTINCT url) AS n_urls,
    count(*) FILTER (status IS NULL) AS n_no_answer,
    count(*) FILTER (status <> 200) AS n_http_errors,
    count(*) FILTER (reason IS NULL) AS n_usable,
    count(*) FILTER (status = 200 AND reason IS NOT NULL) AS n_rejected,
    min(elapsed_ms) FILTER (100 * n_at_most >= 50 * n_timed) AS median_ms,
    min(elapsed_ms) FILTER (100 * n_at_most >= 95 * n_timed) AS p95_ms
FROM responses GROUP BY ALL
