WITH repaired AS (
    SELECT text_id, replace(coalesce(translated_text, ''), '""', '"') AS target,
        coalesce(transliteration, '')
            .replace('Ã¡', 'a').replace('Ã' || chr(160), 'a').replace('Ã¢', 'a').replace('á¹' || chr(173), 't')
            .replace('á¸«', 'h').replace('á¹£', 's').replace('Å¡', 'sh')
            .translate('áäéèêëíìîïóòôöúùûü', 'aaeeeeiiiioooouuuu') AS source
    FROM tablet_texts
)
SELECT text_id, lower(trim(regexp_replace(source, '[\s\v\x{85}\p{Z}]+', ' ', 'g'))) AS source_clean,
    trim(regexp_replace(target, '[\s\v\x{85}\p{Z}]+', ' ', 'g')) AS target_clean,
    len(regexp_extract_all(source_clean, '[^ ]+'))::INT AS source_words,
    len(regexp_extract_all(target_clean, '[^ ]+'))::INT AS target_words,
    target_words / (source_words + 1) AS length_ratio
FROM repaired
