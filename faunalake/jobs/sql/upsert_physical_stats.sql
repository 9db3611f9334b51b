WITH target AS (
    SELECT id, {'name': name, 'height': height, 'weight': weight} AS stored
    FROM creature_info WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id
        ORDER BY name DESC NULLS LAST, height DESC NULLS LAST, weight DESC NULLS LAST) = 1
),
source AS (
    SELECT id, {'name': name, 'height': height, 'weight': weight} AS crawled
    FROM {{stream_latest_creatures}}
)
SELECT id, unnest(coalesce(crawled, stored)),
    CASE
        WHEN stored IS NULL THEN 'inserted'
        WHEN crawled IS NULL THEN 'retained'
        WHEN stored IS NOT DISTINCT FROM crawled THEN 'unchanged'
        ELSE 'updated'
    END AS outcome
FROM target FULL JOIN source USING (id)
