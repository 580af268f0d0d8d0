WITH reviews AS (
    SELECT DISTINCT *, nullif(len(regexp_extract_all(review_comment_message, '[^\s\v\x{85}\p{Z}]+')), 0) AS words
    FROM order_reviews
)
SELECT review_score, count(*) AS n_reviews, 100 * count(words) / count(*) AS with_text_pct,
    avg(length(review_comment_message)) FILTER (words > 0) AS mean_chars, avg(words) AS mean_words
FROM reviews
GROUP BY 1
