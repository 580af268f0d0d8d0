WITH texts AS (
    SELECT 'document' AS side, doc_id AS id, text FROM documents
    UNION ALL
    SELECT 'item', item_id, text FROM benchmark
), terms AS (
    SELECT side, id, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf FROM terms WHERE side = 'document' GROUP BY ALL
), corpus AS (
    SELECT count(DISTINCT doc_id) AS n_docs, sum(tf)::BIGINT AS n_terms FROM postings
), lengths AS (
    SELECT doc_id, 50 + (50 * sum(tf)::BIGINT * n_docs) // n_terms AS m
    FROM postings, corpus GROUP BY doc_id, n_docs, n_terms
), weights AS (
    SELECT term, floor(1000 * ln((2 * n_docs + 2)::DOUBLE / (2 * count(*) + 1)))::BIGINT AS w
    FROM postings, corpus GROUP BY term, n_docs
), scores AS (
    SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * m)))::BIGINT AS score
    FROM (SELECT DISTINCT id AS item_id, term FROM terms WHERE side = 'item')
    JOIN postings USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id)
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INTEGER AS rank, doc_id, score
FROM scores
WHERE score > 0
QUALIFY rank <= 50
