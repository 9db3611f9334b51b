WITH learned AS (SELECT *, count(*) OVER (PARTITION BY move_id) AS n FROM {{movesets}})
SELECT a.move_id AS move_a, b.move_id AS move_b, count(*) AS n_both, a.n AS n_a, b.n AS n_b,
    count(*) * (SELECT count(DISTINCT learner) FROM learned) / (a.n * b.n) AS lift
FROM learned a JOIN learned b ON a.learner = b.learner AND a.move_id < b.move_id
GROUP BY a.move_id, b.move_id, a.n, b.n
HAVING count(*) >= 5
