import math
from collections import Counter

import pytest

from foldwright.plans import corpus
from foldwright.sources.tables import load, read_csv, write_table
from tests import brute_force
from tests.support import (
    assert_same_rows,
    collect_pandas,
    read_pandas,
    read_rows,
    collect_rows,
    get_tables_dir,
)


def test_sentence_split(spark, messy_dir):
    expected = [
        (text["text_id"], side, sentence_no, sentence, len(brute_force.words(sentence)))
        for text in read_rows(messy_dir, "tablet_texts")
        for side, sentences in (
            ("source", brute_force.source_sentences(text["transliteration"])),
            ("target", brute_force.target_sentences(text["translated_text"])),
        )
        for sentence_no, sentence in enumerate(sentences, 1)
    ]
    assert_same_rows(corpus.sentence_split(spark, messy_dir), expected)


def test_sentence_align(spark, messy_dir):
    expected = [
        (text["text_id"], *pair)
        for text in read_rows(messy_dir, "tablet_texts")
        for pair in brute_force.aligned(
            text["transliteration"], text["translated_text"]
        )
    ]
    assert_same_rows(corpus.sentence_align(spark, messy_dir), expected)


def test_page_quotes(spark, messy_dir):
    expected = {
        (
            page["pdf_name"],
            page["page_no"],
            quote_no,
            quote,
            brute_force.language(quote),
        )
        for page in read_rows(messy_dir, "publication_pages")
        for quote_no, quote in enumerate(brute_force.quotes(page["page_text"]), 1)
    }
    assert_same_rows(corpus.page_quotes(spark, messy_dir), expected)


def test_mined_translations(spark, messy_dir, any_size):
    expected = brute_force.mined(
        read_rows(messy_dir, "tablet_texts"), read_rows(messy_dir, "publication_pages")
    )
    assert len(expected) > 50
    assert_same_rows(corpus.mined_translations(spark, messy_dir), expected)


def test_reconstruct_prefers_seed_translations_and_overwrites_output(
    spark, messy_dir, tmp_path
):
    for table_name, filename in (
        ("tablet_texts", "texts.csv"),
        ("publication_pages", "pages.csv"),
    ):
        write_table(load(spark, messy_dir, table_name), str(tmp_path / filename), "csv")
    texts = read_rows(messy_dir, "tablet_texts")
    sources = {text["text_id"]: text["transliteration"] for text in texts}
    documents = [
        ("seed", *row[:3], "english")
        for row in sorted(collect_rows(corpus.text_normalize(spark, messy_dir)))
    ]
    mined_rows = sorted(
        brute_force.mined(texts, read_rows(messy_dir, "publication_pages"))
    )
    documents += [
        ("mined", text_id, sources[text_id], quote, language)
        for text_id, _, _, quote, language in mined_rows
    ]
    expected = {}
    for origin, text_id, source, target, language in documents:
        for _, _, src_sentence, tgt_sentence, ratio in brute_force.aligned(
            source, target
        ):
            passes_filters = (
                all(
                    10 <= len(sentence) <= 500
                    for sentence in (src_sentence, tgt_sentence)
                )
                and 0.5 <= ratio <= 3
            )
            expected.setdefault(
                src_sentence,
                (
                    src_sentence,
                    tgt_sentence,
                    origin,
                    text_id,
                    language,
                    ratio,
                    passes_filters,
                ),
            )

    for _ in range(2):
        result = corpus.reconstruct(spark, str(tmp_path), str(tmp_path / "out"))
    assert_same_rows(result, expected.values())
    assert_same_rows(
        read_csv(spark, str(tmp_path / "out/corpus"), result.schema), expected.values()
    )


def test_subword_merges(spark, messy_dir, tmp_path):
    expected = brute_force.learn_bpe_merges(
        [text["transliteration"] for text in read_rows(messy_dir, "tablet_texts")], 5000
    )
    merges_df = corpus.subword_merges(spark, messy_dir, str(tmp_path))
    assert_same_rows(
        merges_df, [(rank, *merge) for rank, merge in enumerate(expected, 1)]
    )
    tokens = {
        row["token"]
        for row in spark.read.parquet(str(tmp_path / "vocabulary")).collect()
    }
    assert tokens > {left + right for left, right, _ in expected}


def test_augment_preserves_lineage_and_matches_expected_rates(spark, messy_dir):
    texts = {text["text_id"]: text for text in read_rows(messy_dir, "tablet_texts")}
    valid_ids = {
        key
        for key, text in texts.items()
        if brute_force.words(text["transliteration"])
        and brute_force.words(text["translated_text"])
    }
    rows = collect_rows(corpus.augment(spark, messy_dir))
    assert sorted(row[:2] for row in rows) == sorted(
        (key, copy_no) for key in valid_ids for copy_no in (0, 1)
    )
    n_eligible = n_removed = n_reordered = 0
    for text_id, copy_no, source, target, dropped, swapped in rows:
        original = brute_force.words(texts[text_id]["transliteration"])
        augmented = brute_force.words(source)
        remaining = iter(original)
        is_subsequence = all(word in remaining for word in augmented)
        assert target == texts[text_id]["translated_text"] and source == " ".join(
            augmented
        )
        assert Counter(augmented) <= Counter(original) and (
            dropped or len(augmented) == len(original)
        )
        assert (swapped or is_subsequence) and (copy_no or not (dropped or swapped))
        n_eligible = n_eligible + dropped * len(original)
        n_removed = n_removed + len(original) - len(augmented)
        n_reordered += not is_subsequence
    assert (
        abs(n_removed / n_eligible - 0.1) < 4 * math.sqrt(0.09 / n_eligible)
        and n_reordered > len(valid_ids) / 4
    )
    for flag_index in (4, 5):
        assert abs(
            sum(row[flag_index] for row in rows) / len(valid_ids) - 0.5
        ) < 2 / math.sqrt(len(valid_ids))


@pytest.mark.parametrize(("scale", "least_bleu"), [("sf0.01", 0.2), ("sf0.1", 0.5)])
def test_batch_translate_routes_by_language_and_meets_validation_bleu(
    spark, tmp_path, scale, least_bleu
):
    result = collect_pandas(
        corpus.batch_translate(spark, get_tables_dir(scale), str(tmp_path))
    )
    assert (
        set(result.origin) == {"train", "valid", "mined"}
        and not result.duplicated(["origin", "item_id"]).any()
    )
    sources = result.source_text.fillna("")
    assert list(result.language) == list(map(brute_force.language, sources))
    is_passthrough = (result.language == "english") | (sources.str.len() < 5)
    assert (
        result.english_text[is_passthrough].equals(result.source_text[is_passthrough])
        and result.english_text[~is_passthrough].notna().all()
    )
    assert result.groupby("source_text").english_text.nunique().max() == 1
    for language in ("french", "german", "turkish"):
        assert set(
            collect_pandas(
                spark.read.parquet(str(tmp_path / "models" / language))
            ).language
        ) == {language}

    translated = (
        result.query("origin != 'mined'")
        .set_index("item_id")
        .drop(columns="source_text")
    )
    pairs = read_pandas(get_tables_dir(scale), "sentence_pairs").join(
        translated, "pair_id"
    )
    assert list(pairs.origin) == [
        "valid" if key % 20 in (3, 4, 5) else "train" for key in pairs.pair_id
    ]
    scores = [
        brute_force.bleu(pair.target_text, pair.english_text)
        for pair in pairs.query("origin == 'valid'").itertuples()
        if brute_force.words(pair.source_text) and brute_force.words(pair.target_text)
    ]
    metrics = spark.read.json(str(tmp_path / "validation_score")).first()
    assert (
        metrics.mean_bleu == pytest.approx(sum(scores) / len(scores))
        and metrics.mean_bleu > least_bleu
    )
