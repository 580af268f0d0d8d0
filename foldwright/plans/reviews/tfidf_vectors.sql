WITH docs AS (
    SELECT DISTINCT review_id, order_id, regexp_extract_all(lower(review_comment_message), '[\p{L}\p{N}_]{2,}') AS t
    FROM order_reviews
    WHERE len(t) > 0
),
counts AS (
    SELECT review_id, order_id, term, count(*) AS term_count
    FROM (SELECT *, unnest(t || list_transform(range(1, len(t)), lambda i: t[i] || ' ' || t[i + 1])) AS term FROM docs)
    GROUP BY ALL
),
vocabulary AS (
    SELECT term, 1 + ln((1 + n) / (1 + count(*))) AS idf
    FROM counts, (SELECT count(*) AS n FROM docs)
    GROUP BY term, n
    HAVING count(*) BETWEEN 2 AND 0.8 * n
    ORDER BY sum(term_count) DESC, term
    LIMIT 1000
),
weights AS (SELECT *, (1 + ln(term_count)) * idf AS w FROM counts JOIN vocabulary USING (term))
SELECT review_id, order_id, term, term_count, w / sqrt(sum(w * w) OVER (PARTITION BY review_id, order_id)) AS tfidf
FROM weights
