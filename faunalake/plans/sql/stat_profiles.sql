SELECT * FROM {{base_stats_wide}} WHERE total IS NOT NULL
