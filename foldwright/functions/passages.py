"""Quotation and context extraction, sentence splitting and heuristic language detection."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwright.functions.bins import first_match
from foldwright.functions.columns import ColumnRef, evaluate_once, column
from foldwright.functions.numeric import all_of, to_indicator, row_sum
from foldwright.functions.text import (
    WHITESPACE,
    has_text,
    matches,
    null_to_empty,
    normalize_whitespace,
    strip,
    words,
)

# Characters and short words typical of each language.
LANGUAGE_HINTS = {
    "german": ("ü", "ä", "ö", "ß", "und", "der", "die", "das"),
    "french": ("é", "è", "à", "ç", "et", "le", "la", "les"),
    "turkish": ("ı", "ş", "ğ", "ü", "ve", "bir"),
}
DEFAULT_LANGUAGE = "english"
# Opening and closing quotation marks, in priority order.
QUOTE_MARKS = (('"', '"'), ("„", '"'), ("«", "»"))
# Editorial markers for missing text in a tablet transliteration.
GAP_MARKERS = ("<big_gap>", "<gap>")
MIN_SENTENCE_LENGTH = 11


def detect_language(
    text: ColumnRef,
    hints: Mapping[str, Sequence[str]] = LANGUAGE_HINTS,
    default: str = DEFAULT_LANGUAGE,
) -> Column:
    """Return the language with the most hints found in the lowercased text, or ``default`` on a tie or no match."""

    def count_hints(lowered_text: Column) -> Column:
        counts = (
            row_sum(
                to_indicator(lowered_text.contains(hint)) for hint in lang_hints
            ).alias(lang)
            for lang, lang_hints in hints.items()
        )
        return F.struct(*counts)

    def select_language(counts: Column) -> Column:
        cases = [
            (
                (counts[lang] > 0)
                & all_of(
                    counts[lang] > counts[other] for other in hints if other != lang
                ),
                lang,
            )
            for lang in hints
        ]
        return first_match(cases).otherwise(default)

    return evaluate_once(
        evaluate_once(F.lower(null_to_empty(text)), count_hints), select_language
    )


def extract_quotes(
    text: ColumnRef, limit: int = 100, min_length: int = 21, max_length: int = 499
) -> Column:
    """Extract the first ``limit`` distinct quotations, trimmed and ordered by quote style, then position.

    Quotation marks must enclose 10 to 500 characters, so that an unbalanced mark cannot match a whole page.
    """
    spans = F.concat(
        *(
            matches(text, f"{left}([^{right}]{{10,500}}+){right}", 1)
            for left, right in QUOTE_MARKS
        )
    )
    valid_spans = F.filter(
        spans, lambda span: F.length(span).between(min_length, max_length)
    )
    return F.slice(F.array_distinct(F.transform(valid_spans, strip)), 1, limit)


def extract_anchor_words(
    text: ColumnRef, num_leading_words: int = 5, min_length: int = 4
) -> Column:
    """Return the text's leading words that have at least ``min_length`` characters, lowercased.

    Publications identify a text by its opening words, so these serve as search terms.
    """
    cleaned_text = null_to_empty(text)
    for marker in GAP_MARKERS:
        cleaned_text = F.replace(cleaned_text, F.lit(marker), F.lit(""))
    anchors = F.filter(
        F.slice(words(cleaned_text), 1, num_leading_words),
        lambda word: F.length(word) >= min_length,
    )
    return F.transform(anchors, lambda word: lower_preserving_offsets(word))


def lower_preserving_offsets(text: ColumnRef) -> Column:
    """Lowercase text, preserving character offsets. Only the dotted capital I would expand to two characters."""
    return F.lower(F.replace(column(text), F.lit("İ"), F.lit("i")))


def extract_anchor_context(
    anchors: ColumnRef, text: ColumnRef, lowered_text: ColumnRef, width: int = 250
) -> Column:
    """Return the text within ``width`` characters of the earliest anchor match, or null if there is none.

    ``lowered_text`` is the text after :func:`lower_preserving_offsets`. It is precomputed because the same page is
    usually searched many times.
    """
    text, lowered_text = column(text), column(lowered_text)

    def locate_anchor(anchor: Column, index: Column) -> Column:
        return F.struct(
            F.instr(lowered_text, anchor).alias("at"),
            index.alias("order"),
            F.length(anchor).alias("size"),
        )

    def extract_context(hit: Column) -> Column:
        start = F.greatest(hit["at"] - width, F.lit(1))
        return F.substring(text, start, hit["at"] + hit["size"] + width - start)

    hits = F.filter(
        F.transform(column(anchors), locate_anchor), lambda hit: hit["at"] > 0
    )
    return evaluate_once(F.array_min(hits), extract_context)


def clause_sentences(
    text: ColumnRef, marker: str = "-ma", min_words: int = 6, max_words: int = 51
) -> Column:
    """Split unpunctuated text after a word ending in ``marker``, once a sentence has ``min_words`` words.

    A split is forced at ``max_words`` words. Fragments under ``MIN_SENTENCE_LENGTH`` characters are dropped.
    """
    marker_pattern = (
        rf"(?:[^ ]++ ){{{min_words - 1},{max_words - 1}}}?[^ ]*\Q{marker}\E(?![^ ])"
    )
    fallback_pattern = f"[^ ]++(?: [^ ]++){{0,{max_words - 1}}}"
    return _filter_short_sentences(
        matches(normalize_whitespace(text), f"{marker_pattern}|{fallback_pattern}")
    )


def punctuated_sentences(text: ColumnRef) -> Column:
    """Split text into sentences at ``.``, ``!`` or ``?`` followed by whitespace, dropping very short fragments.

    If none remain, the whole trimmed text is returned as one sentence. Blank text gives an empty array.
    """
    text = null_to_empty(text)
    sentences = _filter_short_sentences(
        F.transform(F.split(text, f"[.!?](?<![.!?]{{2}})[.!?]*+{WHITESPACE}+"), strip)
    )
    return evaluate_once(
        sentences,
        lambda arr: F.when(
            (F.size(arr) == 0) & has_text(text), F.array(strip(text))
        ).otherwise(arr),
    )


def _filter_short_sentences(sentences: Column) -> Column:
    return F.filter(
        sentences, lambda sentence: F.length(sentence) >= MIN_SENTENCE_LENGTH
    )
