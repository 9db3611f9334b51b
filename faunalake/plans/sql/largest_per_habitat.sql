WITH dwellers AS (
    SELECT DISTINCT creature_habitat AS habitat, creature_id
    FROM {{stg_habitats}} WHERE creature_habitat IS NOT NULL
),
amounts AS (UNPIVOT {{creature_sizes}} ON height, weight INTO NAME measure VALUE amount)
SELECT habitat, measure, creature_id, amount,
    rank() OVER (PARTITION BY habitat, measure ORDER BY amount DESC)::INT AS place
FROM dwellers JOIN amounts USING (creature_id)
QUALIFY place <= 3
