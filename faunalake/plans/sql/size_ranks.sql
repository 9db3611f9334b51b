SELECT creature_id,
    height,
    if(height IS NULL, NULL, rank() OVER (ORDER BY height DESC NULLS LAST)) AS height_rank,
    if(height IS NULL, NULL, cume_dist() OVER (PARTITION BY height IS NULL ORDER BY height))
        AS height_percentile,
    weight,
    if(weight IS NULL, NULL, rank() OVER (ORDER BY weight DESC NULLS LAST)) AS weight_rank,
    if(weight IS NULL, NULL, cume_dist() OVER (PARTITION BY weight IS NULL ORDER BY weight))
        AS weight_percentile
FROM {{creature_sizes}}
