WITH frames AS (SELECT DISTINCT * FROM tracking_frames WHERE phase = 'input'),
cells AS (
    SELECT 'player_weight' AS column_name, player_weight AS text FROM frames
    UNION ALL SELECT 'player_height', player_height FROM frames
    UNION ALL SELECT 'review_creation_date', review_creation_date FROM (SELECT DISTINCT * FROM order_reviews)
),
texts AS (SELECT column_name, coalesce(text, '') AS raw_text, count(*) AS n_rows FROM cells GROUP BY ALL),
parsed AS (
    SELECT *,
        CASE
            WHEN column_name = 'player_weight' AND regexp_full_match(raw_text, '[+-]?\d+(\.\d+)?')
                THEN raw_text::DOUBLE
            WHEN column_name = 'player_height' AND regexp_full_match(raw_text, '\d+(\.\d+)?-\d+(\.\d+)?')
                THEN 12 * split_part(raw_text, '-', 1)::DOUBLE + split_part(raw_text, '-', 2)::DOUBLE
        END AS number,
        CASE
            WHEN column_name = 'review_creation_date' AND raw_text >= '0001'
                AND regexp_full_match(raw_text, '\d{4}-\d\d-\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
                THEN try_cast(raw_text AS TIMESTAMP)
        END AS time_value
    FROM texts
)
SELECT column_name, raw_text,
    CASE WHEN raw_text = '' THEN 'missing' WHEN number IS NULL AND time_value IS NULL THEN 'invalid' ELSE 'ok' END
        AS status,
    coalesce(number, CASE column_name WHEN 'player_weight' THEN 200 WHEN 'player_height' THEN 72 END) AS number_value,
    time_value, n_rows
FROM parsed
