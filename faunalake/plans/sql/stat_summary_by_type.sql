SELECT type_name, base_stat_name, count(*) AS n, min(best) AS lowest, max(best) AS highest,
    avg(best) AS mean_value, median(best::DOUBLE) AS median_value, stddev_samp(best) AS std_dev
FROM (
    SELECT id AS creature_id, base_stat_name, max(base_stat) AS best
    FROM creature_base_stats WHERE base_stat_name IS NOT NULL AND base_stat IS NOT NULL GROUP BY ALL
)
JOIN {{creature_types}} USING (creature_id)
GROUP BY ALL
