SELECT move_id, count(*) AS approx_rows FROM creature_moves
GROUP BY ALL HAVING 200 * count(*) >= (SELECT count(*) FROM creature_moves)
