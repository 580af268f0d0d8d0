WITH complaints AS (
    SELECT review_id, order_id, review_score,
        trim(regexp_replace(review_comment_message, '[\s\v\x{85}\p{Z}]+', ' ', 'g'), ' ') AS body
    FROM (SELECT DISTINCT * FROM order_reviews)
    WHERE review_score IN (1, 2)
)
SELECT review_id, order_id, review_score,
    format('Order {}, {} of 5: {}', order_id, review_score, if(length(body) > 60, left(body, 60) || '...', body))
        AS subject,
    body
FROM complaints
WHERE body <> ''
