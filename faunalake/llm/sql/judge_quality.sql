WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, coalesce(text, '') AS body,
        regexp_extract_all(body, '[^\x20\x09-\x0D]+') AS words,
        [line FOR line IN string_split(body, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), phrases AS (
    SELECT doc, place, string_agg(word, ' ') OVER w AS phrase
    FROM (SELECT doc, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM numbered)
    WINDOW w AS (PARTITION BY doc ORDER BY place ROWS BETWEEN CURRENT ROW AND 7 FOLLOWING)
    QUALIFY count(*) OVER w = 8
), repeats AS (
    SELECT doc, count(DISTINCT covered) AS n
    FROM (
        SELECT doc, unnest(range(place, place + 8)) AS covered
        FROM (FROM phrases QUALIFY count(*) OVER (PARTITION BY doc, phrase) > 1)
    )
    GROUP BY doc
), abuse AS (
    SELECT doc, count(*) AS n_abusive
    FROM (SELECT doc, unnest(regexp_extract_all(lower(body), '\p{L}+')) AS word FROM numbered)
    WHERE word IN {{learn_blocklist}} OR regexp_full_match(word,
        '(asshole|bastard|bitch|cretin|disgusting|dumbass|idiot|imbecile|jerk|loser|moron|'
        || 'pathetic|scum|scumbag|stupid|worthless)s?')
    GROUP BY doc
)
SELECT doc_id, len(words) AS n_words,
    length(regexp_replace(body, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    len(lines) - len(list_distinct(lines)) AS n_dup_lines,
    coalesce(n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed,
    NOT base_failed
        AND 2 * n_dup_lines <= len(lines)
        AND 4 * n_symbols <= n_words
        AND word_chars BETWEEN 2 * n_words AND 15 * n_words
        AND 2 * len(regexp_extract_all(body, '\p{Lu}{2,}')) <= n_words
        AND coalesce(n_abusive, 0) <= greatest(n_words / 200, 1) AS kept
FROM numbered LEFT JOIN repeats USING (doc) LEFT JOIN abuse USING (doc)
