WITH pairs AS (
    SELECT text_id, regexp_extract_all(transliteration, '[^\s\v\x{85}\p{Z}]+') AS words, len(words) AS s,
        len(regexp_extract_all(translated_text, '[^\s\v\x{85}\p{Z}]+')) AS t
    FROM tablet_texts
    WHERE s > 0 AND t > 0
),
scored AS (
    SELECT 'length' AS strategy, text_id, length(array_to_string(words, ' '))::DOUBLE AS difficulty FROM pairs
    UNION ALL
    SELECT 'complexity', text_id, abs(t - s - 1) / (s + 1) FROM pairs
)
SELECT strategy, text_id, difficulty,
    row_number() OVER (PARTITION BY strategy ORDER BY difficulty, text_id) - 1 AS sort_position,
    CASE WHEN sort_position < n // 3 THEN 1 WHEN sort_position < 2 * n // 3 THEN 2 ELSE 3 END AS stage
FROM scored, (SELECT count(*) AS n FROM pairs)
