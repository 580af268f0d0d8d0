WITH kept AS (
    SELECT DISTINCT review_id, order_id,
        list_filter(
            regexp_extract_all(lower(coalesce(review_comment_message, '')), '[\p{L}\p{N}_]{3,}'),
            lambda t: t NOT IN ('que', 'com', 'para', 'uma', 'foi', 'mas', 'por', 'muito', 'prazo')
        ) AS tokens
    FROM order_reviews
)
SELECT review_id, order_id,
    coalesce(array_to_string(
        list_transform(
            tokens, lambda t: regexp_replace(t, '^(.{3,}?)(ções|mente|ando|inho|ção|ado|os|as|ar|o|a)$', '\1')
        ),
        ' '
    ), '') AS stemmed_text,
    len(tokens)::INT AS n_stems
FROM kept
