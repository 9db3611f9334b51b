SELECT *, n_shared / n_either AS similarity
FROM {{moveset_overlaps}} WHERE 5 * n_shared >= 4 * n_either
