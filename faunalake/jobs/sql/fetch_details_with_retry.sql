SELECT crawl_date, url, coalesce(attempt, 4)::INT AS attempts, response_id, status,
    length(body) AS body_chars
FROM (SELECT DISTINCT crawl_date, url FROM {{scan_listing_entries}} WHERE url IS NOT NULL)
LEFT JOIN {{replayed_answers}} USING (crawl_date, url)
