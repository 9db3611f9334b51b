SELECT response_id, crawl_date, url, status, length(body) AS body_chars,
    if(body IS NULL, NULL, first(response_id) OVER (
        PARTITION BY body ORDER BY crawl_date, fetched_at, response_id)) AS first_response_id,
    if(body IS NULL, NULL, count(*) OVER (PARTITION BY body)) AS n_sharing
FROM (SELECT DISTINCT * FROM api_responses)
