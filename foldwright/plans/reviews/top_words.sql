WITH uses AS (
    SELECT review_id, order_id,
        CASE WHEN review_score <= 2 THEN 'negative' WHEN review_score = 3 THEN 'neutral' ELSE 'positive' END
            AS sentiment,
        unnest(regexp_extract_all(lower(review_comment_message), '[\p{L}\p{N}_]{3,}')) AS word
    FROM (SELECT DISTINCT * FROM order_reviews)
    WHERE review_score IS NOT NULL
),
counts AS (
    SELECT sentiment, word, count(*) AS n_uses, count(DISTINCT (review_id, order_id)) AS n_reviews
    FROM uses
    WHERE word NOT IN ('que', 'com', 'para', 'uma', 'foi', 'mas', 'por', 'muito', 'prazo')
    GROUP BY ALL
)
SELECT sentiment, row_number() OVER (PARTITION BY sentiment ORDER BY n_uses DESC, word)::INT AS word_rank,
    word, n_uses, n_reviews
FROM counts
QUALIFY word_rank <= 20
