WITH RECURSIVE latest AS MATERIALIZED (
    SELECT listing_id, crawl_date, url,
        if(json_type(doc, '$.next') = 'VARCHAR', doc ->> '$.next', NULL) AS next,
        if(json_type(doc, '$.previous') = 'VARCHAR', doc ->> '$.previous', NULL) AS previous,
        if(json_type(doc, '$.count') IN ('BIGINT', 'UBIGINT'),
            try_cast(doc ->> '$.count' AS BIGINT), NULL) AS announced
    FROM {{checked_pages}} WHERE reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY crawl_date, url ORDER BY fetched_at DESC, listing_id DESC) = 1
),
visits AS (
    SELECT crawl_date, url AS first_url, announced, listing_id, url, next, [url] AS visited
    FROM latest WHERE previous IS NULL
    UNION ALL
    SELECT v.crawl_date, first_url, v.announced, p.listing_id, p.url, p.next, visited || [p.url]
    FROM visits v JOIN latest p ON p.crawl_date = v.crawl_date AND p.url = v.next
    WHERE NOT list_contains(visited, p.url)
),
reached AS (
    SELECT v.crawl_date, first_url, count(DISTINCT e.url) AS n_entries
    FROM visits v LEFT JOIN {{scan_listing_entries}} e USING (listing_id) GROUP BY ALL
)
SELECT crawl_date, first_url, url AS last_url,
    CASE WHEN next IS NULL THEN 'end' WHEN list_contains(visited, next) THEN 'loop' ELSE 'broken' END
        AS ending,
    len(visited) AS n_pages, n_entries, announced
FROM visits JOIN reached USING (crawl_date, first_url)
QUALIFY n_pages = max(n_pages) OVER (PARTITION BY crawl_date, first_url)
