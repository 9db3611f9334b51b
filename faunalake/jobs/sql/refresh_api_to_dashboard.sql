-- The enlarged tables take the place of the stored ones.
WITH crawled AS MATERIALIZED {{ingest_api_to_lake}},
creature_info AS (
    SELECT * FROM main.creature_info
    UNION ALL
    SELECT id, creature_name, height, weight, label FROM crawled WHERE table_name = 'creature_info'
),
creature_generations AS (
    SELECT * FROM main.creature_generations
    UNION ALL SELECT label, creature_name FROM crawled WHERE table_name = 'creature_generations'
),
creature_habitats AS (
    SELECT * FROM main.creature_habitats
    UNION ALL SELECT label, creature_name FROM crawled WHERE table_name = 'creature_habitats'
),
creature_moves AS (
    SELECT * FROM main.creature_moves
    UNION ALL
    SELECT creature_name, id, label, move_accuracy FROM crawled WHERE table_name = 'creature_moves'
)
SELECT * FROM {{dashboard_answers}}
