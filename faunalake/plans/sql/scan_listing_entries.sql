WITH entries AS (
    SELECT listing_id, crawl_date, resource,
        generate_subscripts(json_extract(doc, '$.results[*]'), 1)::INT AS entry_no,
        unnest(json_extract(doc, '$.results[*]')) AS entry
    FROM {{checked_pages}} WHERE reason IS NULL
),
pieces AS (SELECT *, string_split(entry ->> '$.url', '/')[-2] AS piece FROM entries)
SELECT listing_id, entry_no, crawl_date, resource,
    entry ->> '$.name' AS name,
    entry ->> '$.url' AS url,
    CASE WHEN regexp_full_match(piece, '[0-9]{1,18}') THEN piece::BIGINT END AS url_id
FROM pieces
