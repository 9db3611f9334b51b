SELECT *, vigor + strike + guard + focus + ward + pace AS total
FROM (
    SELECT id AS creature_id,
        max(base_stat) FILTER (base_stat_name = 'vigor') AS vigor,
        max(base_stat) FILTER (base_stat_name = 'strike') AS strike,
        max(base_stat) FILTER (base_stat_name = 'guard') AS guard,
        max(base_stat) FILTER (base_stat_name = 'focus') AS focus,
        max(base_stat) FILTER (base_stat_name = 'ward') AS ward,
        max(base_stat) FILTER (base_stat_name = 'pace') AS pace
    FROM creature_base_stats WHERE id IS NOT NULL GROUP BY ALL
)
