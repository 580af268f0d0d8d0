WITH docs AS (
    SELECT DISTINCT (review_id, order_id) AS id,
        trim(regexp_replace(lower(review_comment_message), '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS text
    FROM order_reviews
    WHERE text <> ''
),
pieces AS (
    SELECT id, 'char' AS kind, text AS piece, [2, 3, 4] AS sizes FROM docs
    UNION ALL
    SELECT id, 'char_wb', ' ' || unnest(string_split(text, ' ')) || ' ', [3, 4, 5] FROM docs
),
grams AS (
    SELECT id, kind, unnest(list_transform(range(length(piece) - size + 1), lambda i: piece[i + 1:i + size])) AS gram
    FROM (SELECT *, unnest(sizes) AS size FROM pieces)
),
counts AS (SELECT kind, gram, count(DISTINCT id) AS n_docs, count(*) AS n_uses FROM grams GROUP BY ALL)
SELECT kind, row_number() OVER (PARTITION BY kind ORDER BY n_uses DESC, gram)::INT AS gram_rank,
    gram, n_docs, n_uses, 1 + ln((1 + n) / (1 + n_docs)) AS idf
FROM counts, (SELECT count(*) AS n FROM docs)
WHERE n_docs BETWEEN 2 AND 0.9 * n
QUALIFY gram_rank <= 2000
