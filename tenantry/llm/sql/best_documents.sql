-- BM25 in integers, from a plain join of the items' terms to the documents'.
WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), occurrences AS (
    SELECT side, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+'
    )) AS term
    FROM texts
), postings AS (
    SELECT
        id AS doc_id,
        term,
        count(*) AS tf,
        sum(count(*)) OVER (PARTITION BY id) AS n,
        count(*) OVER (PARTITION BY term) AS df
    FROM occurrences
    WHERE side = 'document'
    GROUP BY id, term
), corpus AS (
    SELECT count(DISTINCT doc_id) AS documents, sum(tf) AS terms FROM postings
), impacts AS (
    SELECT
        doc_id,
        term,
        floor(1000 * ln((2 * documents + 2) / (2 * df + 1)))::BIGINT AS weight,
        (1000000000 * tf) // (1000 * tf + 12 * (75 + (25 * n * documents) // terms)) AS impact
    FROM postings, corpus
), scores AS (
    SELECT id AS item_id, doc_id, sum(weight * impact)::BIGINT AS score
    FROM occurrences JOIN impacts USING (term)
    WHERE side = 'item'
    GROUP BY id, doc_id
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 20
