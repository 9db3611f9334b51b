SELECT url,
    last(response_id ORDER BY fetched_at, response_id) FILTER (usable) AS response_id,
    max(fetched_at) FILTER (usable) AS fetched_at,
    count(*) AS n_responses,
    count(*) FILTER (usable) AS n_usable,
    last(status ORDER BY fetched_at, response_id) AS last_status
FROM (
    SELECT DISTINCT url, response_id, fetched_at, status, reason IS NULL AS usable
    FROM {{checked_responses}}
)
GROUP BY url
