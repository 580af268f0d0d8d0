WITH masks AS (
    SELECT DISTINCT image_id, class_id, origin,
        regexp_extract_all(coalesce(encoded_pixels, ''), '[^\s\v\x{85}\p{Z}]+') AS tokens,
        len(tokens) % 2 = 1
            OR len(list_filter(tokens, lambda t: NOT regexp_full_match(t, '0*[1-9][0-9]*'))) > 0 AS is_malformed
    FROM defect_masks
),
runs AS (
    SELECT image_id, class_id, origin,
        least(unnest(tokens[1:-1:2])::DOUBLE, 409601)::BIGINT AS start,
        least(unnest(tokens[2:-1:2])::DOUBLE, 409601)::BIGINT AS length
    FROM masks
    WHERE NOT is_malformed
),
pixels AS (
    SELECT DISTINCT image_id, class_id, origin, unnest(range(start, least(start + length, 409601))) AS p FROM runs
),
marked AS (
    SELECT image_id, class_id, p, bool_or(origin = 'annotator') AS is_true, bool_or(origin = 'network') AS is_pred
    FROM pixels
    GROUP BY ALL
)
SELECT image_id, class_id, count(*) FILTER (is_true) AS true_area, count(*) FILTER (is_pred) AS pred_area,
    count(*) FILTER (is_true AND is_pred) AS overlap, (2 * overlap + 1) / (true_area + pred_area + 1) AS dice
FROM (SELECT DISTINCT image_id, unnest([1, 2, 3, 4]) AS class_id FROM defect_masks)
LEFT JOIN marked USING (image_id, class_id)
GROUP BY 1, 2
