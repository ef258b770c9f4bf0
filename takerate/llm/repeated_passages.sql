WITH split AS MATERIALIZED (
    SELECT row_number() OVER () AS n, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), placed AS MATERIALIZED (
    SELECT n, doc_id, len(words) AS n_words, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), passages AS (
    SELECT *,
           string_agg(word, ' ') OVER (PARTITION BY n ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
               AS passage
    FROM placed
), judged AS (
    SELECT n, place, word,
           place + 12 <= n_words AND min(doc_id) OVER (PARTITION BY passage) IS DISTINCT FROM doc_id AS is_repeat
    FROM passages
), covered AS (
    SELECT n, place, word, bool_or(is_repeat) OVER (PARTITION BY n ORDER BY place ROWS 12 PRECEDING) AS is_removed
    FROM judged
)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (is_removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT is_removed), '')) AS kept_sha256
FROM (SELECT n, doc_id FROM split) LEFT JOIN covered USING (n)
GROUP BY n, doc_id
