-- The final answers take the place of the archive and are flattened like any response.
WITH answers AS MATERIALIZED (
    SELECT entry.*, response_id, status, body, fetched_at
    FROM {{newest_entries}} entry JOIN {{replayed_answers}} USING (crawl_date, url)
),
api_responses AS (SELECT * FROM answers)
SELECT * EXCLUDE (response_id, crawl_date, url, fetched_at) FROM {{flat_rows}}
