WITH texts AS (
    SELECT row_number() OVER () AS line, doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT line, doc_id, len(words) AS n_words, generate_subscripts(words, 1) AS place, unnest(words) AS word
    FROM texts
), windows AS (
    SELECT *,
        string_agg(word, ' ') OVER (PARTITION BY line ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING)
            AS passage
    FROM words
), compared AS (
    SELECT *, coalesce(place + 12 <= n_words AND doc_id > min(doc_id) OVER (PARTITION BY passage), false) AS repeats
    FROM windows
), covered AS (
    SELECT *, bool_or(repeats) OVER (PARTITION BY line ORDER BY place ROWS 12 PRECEDING) AS removed
    FROM compared
)
SELECT
    texts.doc_id,
    count(word) AS n_words,
    count(*) FILTER (removed) AS n_removed,
    sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM texts
LEFT JOIN covered USING (line)
GROUP BY line, texts.doc_id
