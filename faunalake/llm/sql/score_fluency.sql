WITH numbered AS MATERIALIZED (
    SELECT row_number() OVER () AS doc, doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+') AS words
    FROM documents
), tokens AS (
    SELECT doc, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM numbered
), ngrams AS (
    SELECT doc, place, word AS g1, lag(word) OVER w || ' ' || word AS g2,
        lag(word, 2) OVER w || ' ' || lag(word) OVER w || ' ' || word AS g3
    FROM tokens WINDOW w AS (PARTITION BY doc ORDER BY place)
), elsewhere AS (
    SELECT doc, place, count(*) OVER () - count(*) OVER (PARTITION BY doc) AS c0,
        count(g1) OVER (PARTITION BY g1) - count(g1) OVER (PARTITION BY g1, doc) AS c1,
        count(g2) OVER (PARTITION BY g2) - count(g2) OVER (PARTITION BY g2, doc) AS c2,
        count(g3) OVER (PARTITION BY g3) - count(g3) OVER (PARTITION BY g3, doc) AS c3
    FROM ngrams
), scored AS (
    SELECT doc, c1 = 0 AS unseen, (place > 1 AND c2 = 0) OR (place > 2 AND c3 = 0) AS backed_off,
        CASE WHEN c3 > 0 THEN c3 / lag(c2) OVER w
            WHEN c2 > 0 THEN pow(0.4, least(place, 3) - 2) * c2 / lag(c1) OVER w
            ELSE pow(0.4, least(place, 3) - 1) * (c1 + 1) / (c0 + 1) END AS score
    FROM elsewhere WINDOW w AS (PARTITION BY doc ORDER BY place)
)
SELECT doc_id, count(score) AS n_words, count(*) FILTER (backed_off) AS n_backed_off,
    count(*) FILTER (unseen) AS n_unseen, coalesce(sum(ln(score)), 0) AS log_score,
    exp(-avg(ln(score))) AS perplexity
FROM numbered LEFT JOIN scored USING (doc)
GROUP BY doc, doc_id
