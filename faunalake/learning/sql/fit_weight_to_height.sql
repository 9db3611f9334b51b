SELECT type_name, count(*) AS n,
    regr_slope(ln(weight), ln(height)) AS slope,
    regr_intercept(ln(weight), ln(height)) AS intercept,
    if(min(weight) < max(weight), regr_r2(ln(weight), ln(height)), NULL) AS r_squared
FROM {{creature_sizes}} JOIN {{creature_types}} USING (creature_id)
WHERE height > 0 AND weight > 0
GROUP BY ALL HAVING count(DISTINCT height) > 1
