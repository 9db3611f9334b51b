WITH snapshots AS MATERIALIZED (
    SELECT * FROM {{creature_documents}} WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY crawl_date, id ORDER BY fetched_at DESC, response_id DESC) = 1
),
steps AS (
    SELECT crawl_date AS later, lag(crawl_date) OVER (ORDER BY crawl_date) AS earlier
    FROM (SELECT DISTINCT crawl_date FROM api_responses) QUALIFY earlier IS NOT NULL
),
a AS (SELECT * FROM steps JOIN snapshots ON crawl_date = earlier),
b AS (SELECT * FROM steps JOIN snapshots ON crawl_date = later)
SELECT later AS crawl_date, id,
    CASE WHEN a.id IS NULL THEN 'added' WHEN b.id IS NULL THEN 'missing' ELSE 'changed' END
        AS change_kind,
    CASE WHEN change_kind = 'changed' THEN concat_ws(',',
        if(a.name IS DISTINCT FROM b.name, 'name', NULL),
        if(a.height IS DISTINCT FROM b.height, 'height', NULL),
        if(a.weight IS DISTINCT FROM b.weight, 'weight', NULL),
        if(a.type_names IS DISTINCT FROM b.type_names, 'types', NULL),
        if(a.stats IS DISTINCT FROM b.stats, 'stats', NULL)) END AS changed_fields
FROM a FULL JOIN b USING (later, id)
WHERE changed_fields IS DISTINCT FROM ''
