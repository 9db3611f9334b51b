WITH entries AS (
    SELECT DISTINCT listing_id, entry.crawl_date, entry.url, fetched_at AS listed_at
    FROM {{scan_listing_entries}} entry JOIN api_listings USING (listing_id)
    WHERE entry.url IS NOT NULL
)
SELECT listing_id, e.url, listed_at, response_id, fetched_at AS answered_at
FROM entries e LEFT JOIN api_responses r
    ON r.crawl_date = e.crawl_date AND r.url = e.url AND status = 200
    AND epoch_us(fetched_at) - epoch_us(listed_at) BETWEEN 0 AND 3600000000
QUALIFY row_number() OVER (PARTITION BY listing_id, e.url ORDER BY fetched_at, response_id) = 1
