WITH latest AS (
    SELECT response_id FROM {{usable_responses}} WHERE resource = 'move'
    QUALIFY row_number() OVER (PARTITION BY url ORDER BY fetched_at DESC, response_id DESC) = 1
),
api_responses AS (SELECT DISTINCT * FROM main.api_responses SEMI JOIN latest USING (response_id))
SELECT learned_by_creature, count(*) AS n_moves,
    list({'move_id': move_id, 'move_name': move_name, 'move_accuracy': move_accuracy}
        ORDER BY move_id, move_name NULLS FIRST, move_accuracy NULLS FIRST) AS moves
FROM {{extract_moves}}
GROUP BY ALL
