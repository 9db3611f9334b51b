WITH chosen AS (
    SELECT doc_id, toxic
    FROM (SELECT doc_id, max(toxic::BOOLEAN) AS toxic FROM labels GROUP BY doc_id)
    WHERE doc_id IS NOT NULL AND toxic IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY toxic ORDER BY md5(doc_id::VARCHAR)) <= 5000
), examples AS MATERIALIZED (
    SELECT doc_id, toxic, max(text) AS body, regexp_extract_all(lower(max(text)), '\p{L}+') AS words
    FROM documents JOIN chosen USING (doc_id)
    WHERE text IS NOT NULL
    GROUP BY doc_id, toxic
), shingles AS (
    SELECT doc_id, string_agg(word, ' ') OVER w AS shingle
    FROM (SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM examples)
    WINDOW w AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
    QUALIFY count(*) OVER w = 5
    UNION ALL
    SELECT doc_id, body FROM examples
), marks AS (
    SELECT doc_id, md5(shingle) AS mark
    FROM shingles
    QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY md5(shingle)) <= 8
), originals AS MATERIALIZED (
    FROM examples
    WHERE doc_id NOT IN (SELECT doc_id FROM marks QUALIFY min(doc_id) OVER (PARTITION BY mark) < doc_id)
)
SELECT word
FROM (SELECT toxic, unnest(list_distinct(words)) AS word FROM originals)
GROUP BY word
HAVING count_if(toxic) >= 5
    AND count_if(toxic) * (SELECT count_if(NOT toxic) FROM originals)
        >= 40 * (count_if(NOT toxic) + 1) * (SELECT count_if(toxic) FROM originals)
