SELECT id AS creature_id, max(height) AS height, max(weight) AS weight
FROM creature_info WHERE id IS NOT NULL GROUP BY ALL
