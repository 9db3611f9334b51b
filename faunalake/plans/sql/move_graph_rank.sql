WITH RECURSIVE learned AS {{movesets}},
arcs AS (
    SELECT *, count(*) OVER (PARTITION BY node_kind, node) AS degree
    FROM (
        SELECT 'creature' AS node_kind, learner AS node, 'move' AS to_kind, move_id::VARCHAR AS to_node
        FROM learned
        UNION ALL SELECT 'move', move_id::VARCHAR, 'creature', learner FROM learned
    )
),
nodes AS (SELECT *, count(*) OVER () AS n FROM (SELECT DISTINCT node_kind, node FROM arcs)),
scores (iteration, node_kind, node, n, score) AS (
    SELECT 0, node_kind, node, n, 1 / n FROM nodes
    UNION ALL
    SELECT iteration + 1, to_kind, to_node, n, 0.15 / n + 0.85 * sum(score / degree)
    FROM scores JOIN arcs USING (node_kind, node)
    WHERE iteration < 20
    GROUP BY iteration, to_kind, to_node, n
)
SELECT node_kind, node, score FROM scores WHERE iteration = 20
