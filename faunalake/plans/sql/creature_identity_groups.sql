WITH RECURSIVE pairs AS (SELECT DISTINCT id, name FROM creature_info WHERE id IS NOT NULL),
reached (id, other) AS (
    SELECT id, id FROM pairs
    UNION
    SELECT b.id, other FROM reached JOIN pairs a USING (id) JOIN pairs b ON a.name = b.name
    WHERE other < b.id
),
members AS (SELECT id, min(other) AS group_id FROM reached GROUP BY ALL),
sizes AS (
    SELECT group_id, count(DISTINCT id) AS n_ids, count(DISTINCT name) AS n_names
    FROM members JOIN pairs USING (id) GROUP BY ALL
)
SELECT id AS creature_id, group_id, n_ids, n_names FROM members JOIN sizes USING (group_id)
