-- The true numbers that approx_names_per_crawl estimates.
WITH mentions AS (
    SELECT crawl_date, resource,
        list_distinct(flatten(list(CASE resource
            WHEN 'creature' THEN [doc ->> '$.name']
            WHEN 'move' THEN doc ->> '$.learned_by_creature[*].name'
            ELSE doc ->> '$.creature_species[*].name'
        END))) AS names
    FROM {{usable_responses}} GROUP BY ALL
)
SELECT crawl_date, resource, len(names) AS n_names,
    len(list_distinct(flatten(list(names) OVER (PARTITION BY resource ORDER BY crawl_date))))
        AS n_names_so_far
FROM mentions
