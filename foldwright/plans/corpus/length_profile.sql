WITH lengths AS (
    SELECT len(regexp_extract_all(transliteration, '[^\s\v\x{85}\p{Z}]+'))::DOUBLE AS source_words,
        len(regexp_extract_all(translated_text, '[^\s\v\x{85}\p{Z}]+'))::DOUBLE AS target_words,
        target_words / (source_words + 1) AS length_ratio
    FROM tablet_texts
    WHERE source_words > 0 AND target_words > 0
)
SELECT feature, count(*) AS n_values, avg(x) AS mean_value, stddev_samp(x) AS std_value, min(x) AS min_value,
    quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS q50, quantile_cont(x, 0.75) AS q75, max(x) AS max_value,
    skewness(x) AS skew, kurtosis(x) AS excess_kurtosis
FROM lengths UNPIVOT (x FOR feature IN (source_words, target_words, length_ratio))
GROUP BY 1
