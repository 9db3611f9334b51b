WITH tries AS (
    SELECT *,
        epoch_us(fetched_at) >= epoch_us(crawl_date + 1) AS after_stop,
        count(*) FILTER (usable) OVER (
            PARTITION BY crawl_date, url ORDER BY fetched_at, response_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS usable_before
    FROM (
        SELECT DISTINCT crawl_date, url, fetched_at, response_id, reason IS NULL AS usable
        FROM {{checked_responses}}
    )
    QUALIFY usable_before = 0
)
SELECT url,
    coalesce(min(if(after_stop, 'resumed', 'kept')) FILTER (usable), 'missing') AS outcome,
    min(response_id) FILTER (usable) AS response_id,
    count(*) FILTER (after_stop) AS requests_after_restart
FROM (SELECT DISTINCT crawl_date, url FROM {{newest_entries}}) LEFT JOIN tries USING (crawl_date, url)
GROUP BY ALL
