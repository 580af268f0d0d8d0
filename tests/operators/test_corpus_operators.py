"""Tests for corpus-level text operators, using synthetic texts."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from foldwright.functions.text import words
from foldwright.operators import candidates, corpus, mentions, subwords, terms
from tests import brute_force
from tests.support import assert_same_rows, collect_rows


@pytest.mark.parametrize(
    ("alphabet", "vocab_size"), [("ab", 22), ("abcdefghijklmnopqrstuvwxy😀-", 70)]
)
def test_bpe_merges_match_sequential_algorithm(table, any_size, alphabet, vocab_size):
    rng = random.Random(9)
    lexicon = ["".join(rng.choices(alphabet, k=rng.randint(1, 6))) for _ in range(60)]
    texts = [
        None,
        "",
        *(" ".join(rng.choices(lexicon, range(1, 61), k=40)) for _ in range(30)),
    ]
    model = subwords.train_bpe(
        table("text string", zip(texts, strict=True)), "text", vocab_size
    )
    assert (
        model.merges == brute_force.learn_bpe_merges(texts, vocab_size)
        and len(model.vocabulary) == vocab_size
    )


def test_bpe_merges_are_exact_on_large_lexicon(table):
    rng = random.Random(3)
    alphabet = "abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMN"
    lexicon = [
        "".join(rng.choices(alphabet, range(5, 45), k=rng.randint(2, 8)))
        for _ in range(4000)
    ]
    texts = [" ".join(rng.choices(lexicon, k=100)) for _ in range(150)]
    model = subwords.train_bpe(
        table("text string", zip(texts, strict=True)), "text", 125
    )
    assert model.merges == brute_force.learn_bpe_merges(texts, 125)
    assert subwords.PASSES_PER_CHECKPOINT < model.passes < len(model.merges)


def test_batched_bpe_merges_are_exact_with_tied_counts():
    n_extra_merges = 0
    for seed in range(1500):
        rng = random.Random(seed)
        alphabet = "abcdefghijklmnop"[: rng.randint(2, 16)]
        lexicon = [
            "".join(rng.choices(alphabet, k=rng.randint(2, 6))) for _ in range(8)
        ]
        corpus_words = rng.choices(lexicon, range(1, 9), k=25)
        word_counts, merges, speculative_merges = (
            Counter(map(" ".join, corpus_words)).items(),
            [],
            [],
        )
        while pair_deltas := subwords.compute_pair_deltas(
            word_counts, [merge[:2] for merge in merges], speculative_merges
        ):
            deltas_by_pair = defaultdict(dict)
            for (pair, step), delta in pair_deltas.items():
                deltas_by_pair[pair][step] = delta
            upper_bounds = {
                pair: sum(max(delta, 0) for delta in deltas.values())
                for pair, deltas in deltas_by_pair.items()
            }
            max_pairs = rng.choice([3, 100])
            top_pairs = {
                pair: deltas_by_pair[pair]
                for pair in sorted(
                    upper_bounds, key=lambda pair: (-upper_bounds[pair], pair)
                )[:max_pairs]
            }
            batch, speculative_merges = subwords.verify_speculative_merges(
                speculative_merges, top_pairs, max_pairs, 20
            )
            merges += batch
            n_extra_merges += len(batch) - 1
        assert merges == brute_force.learn_bpe_merges([" ".join(corpus_words)], 1000)
    assert n_extra_merges > 500


def test_bpe_training_stops_when_no_pairs_remain(table, any_size):
    assert subwords.train_bpe(table("text string", [("aaa b",)]), "text").merges == [
        ("a", "a", 2),
        ("aa", "a", 1),
    ]
    assert subwords.train_bpe(table("text string", []), "text").merges == []


def test_mention_join_is_literal_and_case_insensitive(table, any_size):
    labels = [
        "Zb. 1",
        "zb. 12",
        "ZB. 123",
        "Z*",
        "Zb.",
        "é😀x",
        "",
        None,
        *(f"absent label {i}" for i in range(9)),
    ]
    pages_df = table(
        "book string, page int, text string",
        [
            ("b", 1, "see Zb. 123"),
            ("a", 10, "ZB. 12"),
            ("a", 9, "zbx 1 É😀X"),
            ("a", 1, None),
        ],
    )
    result_df = mentions.mention_join(
        table("label string", zip(labels, strict=True)),
        "label",
        pages_df,
        "text",
        ["book", "page"],
    )
    first_mentions = {
        "Zb. 1": ("a", 10),
        "zb. 12": ("a", 10),
        "ZB. 123": ("b", 1),
        "Zb.": ("a", 10),
        "é😀x": ("a", 9),
    }
    assert_same_rows(
        result_df,
        [(label, *first_mentions.get(label, (None, None))) for label in labels],
    )
    assert (
        mentions.mention_join(
            table("label string", []), "label", pages_df, "text", ["book", "page"]
        ).count()
        == 0
    )


def test_sentence_alignment_methods(table):
    source = "one two three four five six-ma seven eight nine ten"
    pairs_df = table(
        "source string, target string",
        [(source, "A first of five words. Then five more words follow.")],
    )
    aligned = {
        method: corpus.align_sentences(pairs_df, [], "source", "target", method)
        for method in ("position", "progress")
    }
    assert [row[:2] for row in collect_rows(aligned["position"])] == [(1, 1), (2, 2)]
    assert [row[:2] for row in collect_rows(aligned["progress"])] == [
        (2, 2)
    ], "a gap of exactly a tenth is not close enough"


def test_augmentation_does_not_depend_on_partitioning(spark):
    texts_df = spark.range(60).withColumn("text", F.lit("a b c d e f g"))
    results = [
        sorted(collect_rows(corpus.augment_text(df, ["id"], "text", copies=2)))
        for df in (texts_df, texts_df.repartition(3))
    ]
    assert results[0] == results[1] and len(results[0]) == 180


def test_stem_corpus_accepts_custom_stemmer(table):
    stemmed_df = terms.stem_corpus(
        table("text string", [("walking talks walking",), ("",)]),
        words("text"),
        lambda word: word[:4],
    )
    assert_same_rows(stemmed_df.drop("text"), [("walk talk walk",), ("",)])


def test_vocabulary_limits_and_binary_counts(table):
    docs_df = table(
        "id int, text string",
        enumerate(["all a a b", "all a b c", "all c rare", "all"]),
    )
    vocabulary = terms.fit_vocabulary(docs_df, words("text"), max_terms=2)
    counts_df = terms.count_vectors(
        docs_df, ["id"], words("text"), vocabulary, binary=True
    ).drop("idf")
    assert_same_rows(counts_df, [(0, "a", 1), (0, "b", 1), (1, "a", 1), (1, "b", 1)])


def test_bleu_requires_a_match_at_every_ngram_order(table):
    cases = [
        ("a b c", "a b c"),
        ("a b c d", "A  b c d"),
        ("a b c d e", "a b c d"),
        ("a a a a", "a a a a a"),
        ("a b c d", None),
        ("", ""),
    ]
    scores_df = candidates.bleu(
        table(
            "id int, t string, c string",
            [(index, *case) for index, case in enumerate(cases)],
        ),
        ["id"],
        "t",
        "c",
    )
    assert_same_rows(
        scores_df, enumerate([0.0, 1.0, 0.7788007831, 0.2**0.25, 0.0, 0.0])
    )
