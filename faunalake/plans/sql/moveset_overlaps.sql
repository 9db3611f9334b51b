-- Every two learners of at least five moves that share any, by brute force.
WITH sized AS (
    SELECT *, count(*) OVER (PARTITION BY learner) AS size FROM {{movesets}} QUALIFY size >= 5
)
SELECT a.learner AS name_a, b.learner AS name_b, count(*) AS n_shared,
    min(a.size + b.size) - count(*) AS n_either
FROM sized a JOIN sized b ON a.move_id = b.move_id AND a.learner < b.learner
GROUP BY ALL
