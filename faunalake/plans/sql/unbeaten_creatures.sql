WITH typed AS (SELECT * FROM {{stat_profiles}} JOIN {{creature_types}} USING (creature_id))
SELECT type_name, creature_id, total FROM typed a
WHERE NOT EXISTS (
    SELECT 1 FROM typed b
    WHERE b.type_name = a.type_name AND b.total > a.total
        AND b.vigor >= a.vigor AND b.strike >= a.strike AND b.guard >= a.guard
        AND b.focus >= a.focus AND b.ward >= a.ward AND b.pace >= a.pace
)
