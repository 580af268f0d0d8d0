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
    SELECT *, lag(p) OVER (PARTITION BY image_id, class_id, origin ORDER BY p) IS DISTINCT FROM p - 1 AS opens
    FROM pixels
)
SELECT image_id, class_id, origin,
    CASE WHEN is_malformed THEN 'malformed' WHEN count(p) = 0 THEN 'empty' ELSE 'ok' END AS status,
    count(p) AS area, count(*) FILTER (opens) AS n_runs,
    min((p - 1) % 256)::INT AS row_min, max((p - 1) % 256)::INT AS row_max,
    min((p - 1) // 256)::INT AS col_min, max((p - 1) // 256)::INT AS col_max
FROM masks
LEFT JOIN marked USING (image_id, class_id, origin)
GROUP BY image_id, class_id, origin, is_malformed
