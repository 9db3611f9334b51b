WITH names AS (SELECT unnest(['vigor', 'strike', 'guard', 'focus', 'ward', 'pace']) AS stat),
amounts AS (
    UNPIVOT {{stat_profiles}} ON vigor, strike, guard, focus, ward, pace INTO NAME stat VALUE amount
),
found AS (
    SELECT a.stat AS stat_a, b.stat AS stat_b, count(*) AS n, corr(a.amount, b.amount) AS r
    FROM amounts a JOIN amounts b USING (creature_id) GROUP BY ALL
)
SELECT a.stat AS stat_a, b.stat AS stat_b, coalesce(n, 0) AS n, if(isnan(r), NULL, r) AS correlation
FROM names a JOIN names b ON a.stat < b.stat
LEFT JOIN found ON stat_a = a.stat AND stat_b = b.stat
