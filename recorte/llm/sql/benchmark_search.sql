WITH texts AS (
    SELECT true AS is_item, row_number() OVER () AS number, item_id AS id, text FROM benchmark
    UNION ALL
    SELECT false, row_number() OVER (), doc_id, text FROM documents
), occurrences AS (
    SELECT is_item, number, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), counts AS MATERIALIZED (
    SELECT is_item, number, id, term, count(*) AS tf FROM occurrences GROUP BY ALL
), postings AS (
    SELECT number, id AS doc_id, term, tf,
           sum(tf) OVER (PARTITION BY number) AS length,
           count(*) OVER (PARTITION BY term) AS df,
           (SELECT count(DISTINCT number) FROM counts WHERE NOT is_item) AS documents,
           (SELECT sum(tf) FROM counts WHERE NOT is_item) AS terms
    FROM counts
    WHERE NOT is_item
), scores AS (
    SELECT asked.number AS item, asked.id AS item_id, doc_id, sum(
        asked.tf * floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT
        * ((1000000000 * postings.tf) // (1000 * postings.tf + 12 * (75 + (25 * length * documents) // terms)))
    )::BIGINT AS score
    FROM counts AS asked JOIN postings USING (term)
    WHERE asked.is_item
    GROUP BY asked.number, asked.id, postings.number, doc_id
)
SELECT item_id, row_number() OVER (PARTITION BY item ORDER BY score DESC, doc_id)::INT AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
