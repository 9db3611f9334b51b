WITH listed AS (
    SELECT DISTINCT crawl_date, url, true AS is_listed
    FROM {{scan_listing_entries}} WHERE url IS NOT NULL
),
fetched AS (
    SELECT crawl_date, url, count(DISTINCT response_id) AS n, bool_or(reason IS NULL) AS has_usable
    FROM {{checked_responses}} GROUP BY ALL
)
SELECT crawl_date, url,
    CASE
        WHEN is_listed IS NULL THEN 'not_listed'
        WHEN n IS NULL THEN 'never_requested'
        WHEN NOT has_usable THEN 'no_usable_response'
    END AS gap,
    coalesce(n, 0) AS n_responses
FROM listed FULL JOIN fetched USING (crawl_date, url)
WHERE gap IS NOT NULL
