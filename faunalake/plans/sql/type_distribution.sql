SELECT *, n / nullif(sum(n) OVER (), 0)::DOUBLE AS share
FROM (SELECT types AS creature_types, count(DISTINCT id) AS n FROM creature_info GROUP BY ALL)
