WITH document_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT doc_id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words FROM documents)
), item_words AS (
    SELECT item_id, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place
    FROM (SELECT item_id, regexp_extract_all(lower(text), '[\pL\pN]+') AS words FROM benchmark)
    WHERE len(words) >= 7
), equal_words AS (
    SELECT doc_id, item_id, size, d.place - i.place AS shift,
           count(*) OVER (PARTITION BY doc_id, item_id, d.place - i.place ORDER BY d.place
                          RANGE 15 PRECEDING) AS in_window
    FROM document_words d JOIN item_words i USING (word)
), leaks AS (
    SELECT doc_id, item_id, count(*) AS matched_words
    FROM equal_words
    GROUP BY doc_id, item_id, size, shift
    HAVING max(in_window) >= least(size, 13)
)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(DISTINCT item_id) AS n_items,
       coalesce(max(leaks.matched_words), 0) AS matched_words
FROM documents LEFT JOIN leaks USING (doc_id)
GROUP BY doc_id
