"""Tests for text expressions. All inputs are synthetic, and some are deliberately corrupted."""

import random

import pytest
from pyspark.sql import functions as F

from foldwright.functions import answers, passages, text
from tests import brute_force


def make_random_strings(fragments, count=400, most=60):
    rng = random.Random(7)
    return [
        None,
        "",
        *(
            "".join(rng.choices(fragments, k=rng.randint(1, most)))
            for _ in range(count)
        ),
    ]


def test_clean_text(evaluate):
    assert evaluate(
        text.clean_text, "string", ["Não chegou!!! 12/01/2024 R$ 9,90"]
    ) == ["não chegou"]
    fragments = [
        *"/-., _\r\n!",
        "1",
        "23",
        "٣",
        "R$",
        "reais",
        "real",
        "www.",
        "http://",
        "É",
        "é",
        "𝐀",
        "😀",
        " ",
        "₅",
    ]
    messages = make_random_strings(fragments, 2000, 14)
    assert evaluate(text.clean_text, "string", messages) == list(
        map(brute_force.clean_message, messages)
    )


def test_sentence_splitting_matches_brute_force(evaluate):
    sources = make_random_strings(
        ["a ", "bu ", "ki \n", "x"] * 12 + ["-ma ", "-MA ", "-mat "], most=200
    )
    assert evaluate(passages.clause_sentences, "string", sources) == list(
        map(brute_force.source_sentences, sources)
    )
    targets = make_random_strings(["word", "another", " ", " ", "\n", ".", "!", "?"])
    assert evaluate(passages.punctuated_sentences, "string", targets) == list(
        map(brute_force.target_sentences, targets)
    )


def test_quote_extraction_and_language_detection_match_brute_force(evaluate):
    pages = make_random_strings(
        [
            '"',
            "„",
            "«",
            "»",
            " " * 12,
            "und der Hof ",
            "les été\n",
            "bir ş",
            "😀" * 8,
            "x" * 240,
        ]
    )
    assert evaluate(passages.extract_quotes, "string", pages) == list(
        map(brute_force.quotes, pages)
    )
    assert evaluate(passages.detect_language, "string", pages) == [
        brute_force.language(page or "") for page in pages
    ]


def test_anchor_context_uses_first_match_and_preserves_offsets(evaluate):
    def extract_context(page):
        anchors = passages.extract_anchor_words(
            F.lit("<gap> a-na <big_gap>ŠU-mi i a-na-ma x ignored")
        )
        return passages.extract_anchor_context(
            anchors, page, passages.lower_preserving_offsets(page), width=2
        )

    pages = ["İİİ šu-MI... a-na", "A-NA-ma", "ignored", None]
    assert evaluate(extract_context, "string", pages) == [
        "İ šu-MI..",
        "A-NA-m",
        None,
        None,
    ]


def test_tokenization_stopword_removal_and_stemming(evaluate):
    def stem_message(message):
        filtered_tokens = text.remove_stopwords(
            text.tokens(message), ["não", "muito"], keep=["não"]
        )
        return text.strip_suffixes(
            F.array_join(filtered_tokens, " "), ["o", "ado", "a"]
        )

    assert evaluate(stem_message, "string", ["NÃO é muito usado, quebrado!", None]) == [
        "não usad quebr",
        "",
    ]


def test_ngrams(evaluate):
    texts = ["a😀 b", "x", ""]
    assert evaluate(
        lambda col: text.word_ngrams(text.words(col), [1, 2]), "string", texts
    ) == [["a😀", "b", "a😀 b"], ["x"], []]
    assert evaluate(lambda col: text.char_ngrams(col, [3]), "string", texts) == [
        ["a😀 ", "😀 b"],
        [],
        [],
    ]
    assert evaluate(lambda col: text.char_ngrams(col, [3], True), "string", texts) == [
        [" a😀", "a😀 ", " b "],
        [" x "],
        [],
    ]


def test_normalize_chars_fixes_mojibake_before_folding_accents(evaluate):
    def normalize(col):
        return text.normalize_chars(
            col, {text.to_latin1_mojibake("ṣ"): "s"}, {"áä": "a"}, lower=True
        )

    assert evaluate(normalize, "string", [" á¹£á  Á\n", None]) == ["sa á", ""]


def test_keyword_label_uses_first_matching_rule(evaluate):
    rules = {"good": ["bom"], "bad": ["ruim"]}
    assert evaluate(
        lambda col: text.keyword_label(col, rules),
        "string",
        ["ruim BOMba", "Ruim", None],
    ) == ["good", "bad", None]


@pytest.mark.parametrize(
    ("solution", "answer"),
    [
        ("x = 3, so the Answer is: 0042", 42),
        ("the answer is 100000, hence 7", 7),
        ("\\boxed{5} and 9", 5),
        ("from 8 to é6 or 99999999999999999999 a7", 6),
        ("no digits", None),
        (None, None),
    ],
)
def test_extract_answer(evaluate, solution, answer):
    assert evaluate(answers.extract_answer, "string", [solution]) == [answer]


def test_long_texts_are_not_truncated(spark):
    long_text_df = spark.range(1).select(
        F.repeat(F.lit("é-na um-ma. "), (F.col("id") + 50_000).cast("int")).alias("t")
    )
    array_cols = [
        text.char_ngrams("t", [3]),
        text.word_ngrams(text.words(text.clean_text("t")), [2]),
        passages.clause_sentences(F.replace("t", F.lit("."))),
    ]
    assert long_text_df.select(*map(F.size, array_cols)).first() == (
        599_998,
        199_999,
        16_667,
    )
