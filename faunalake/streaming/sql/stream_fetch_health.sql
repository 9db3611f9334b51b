SELECT to_timestamp(floor(epoch_us(fetched_at) / 600000000) * 600) AS period_start, resource,
    count(*) AS n_requests,
    count(*) FILTER (status IS DISTINCT FROM 200) AS n_failed,
    max(elapsed_ms) AS max_elapsed_ms,
    n_requests >= 5 AND 5 * n_failed > n_requests AS alert
FROM (SELECT DISTINCT * EXCLUDE (body) FROM api_responses)
GROUP BY period_start, resource
