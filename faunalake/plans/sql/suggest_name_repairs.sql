-- One edit apart means: equal after the common start, once one or both drop their next character.
WITH orphans AS (
    SELECT DISTINCT creature_name AS orphan_name,
        translate(trim(creature_name, ' '),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS a
    FROM {{unmatched_names}}
    WHERE table_name <> 'creature_base_stats' AND creature_name IS NOT NULL
),
known AS (
    SELECT DISTINCT name,
        translate(trim(name, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS b
    FROM creature_info WHERE name IS NOT NULL
),
compared AS (
    SELECT *, len(list_filter(range(1, length(a) + 1), lambda i: a[:i] = b[:i])) AS common
    FROM orphans JOIN known
        ON abs(length(a) - length(b)) <= 1 AND (a[1] = b[1] OR a[-1] = b[-1] OR length(a || b) <= 2)
),
nearest AS (
    SELECT orphan_name, name, (a <> b)::INT AS distance FROM compared
    WHERE a[common + 2:] IN (b[common + 1:], b[common + 2:]) OR a[common + 1:] = b[common + 2:]
    QUALIFY distance = min(distance) OVER (PARTITION BY orphan_name)
)
SELECT orphan_name, min(name) AS suggestion, min(distance) AS distance, count(name) AS n_candidates
FROM orphans LEFT JOIN nearest USING (orphan_name) GROUP BY ALL
