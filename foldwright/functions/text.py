"""Text cleaning and tokenization. Letters, digits and whitespace follow Unicode, and lengths are in code points.

Every expression runs in time linear in the text length, so long texts are processed without truncation.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from foldwright.functions.bins import first_match
from foldwright.functions.columns import ColumnRef, evaluate_once, column, index_range
from foldwright.functions.numeric import any_of

WHITESPACE = r"\p{IsWhite_Space}"
NON_WHITESPACE = r"\P{IsWhite_Space}"
WORD_CHARACTERS = r"\p{L}\p{N}_"

# Including a non-BMP letter makes Java evaluate the lookbehind by code point instead of by UTF-16 code unit.
_WORD_START = f"(?<![{WORD_CHARACTERS}\U00010000])"
_WORD_END = f"(?![{WORD_CHARACTERS}])"
_DIGIT = r"\p{Nd}"


def _standalone_digits(pattern: str) -> str:
    return f"(?={_DIGIT}){_WORD_START}{pattern}{_WORD_END}"


# Patterns removed by clean_text, in order: URLs, three date formats, two price formats and standalone numbers.
_NOISE_PATTERNS = (
    r"(?:https?://|www\.)[a-z!$-_]+",
    *(
        _standalone_digits(
            f"{_DIGIT}{{1,2}}[{sep}]{_DIGIT}{{1,2}}[{sep}]{_DIGIT}{{2,4}}"
        )
        for sep in "/-."
    ),
    rf"r\${WHITESPACE}?{_DIGIT}+[.,]?{_DIGIT}*",
    _standalone_digits(f"{_DIGIT}++[.,]{_DIGIT}{{2}}{WHITESPACE}?(?:reais?|real)"),
    _standalone_digits(f"{_DIGIT}++"),
)


def null_to_empty(text: ColumnRef) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(column(text), F.lit(""))


def matches(text: ColumnRef, pattern: str, group: int = 0) -> Column:
    """Return all regex matches from left to right; an empty array for null text."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(pattern), group)


def has_text(text: ColumnRef) -> Column:
    """Check whether the text contains a non-whitespace character; false for null."""
    return null_to_empty(text).rlike(NON_WHITESPACE)


def normalize_whitespace(text: ColumnRef) -> Column:
    """Collapse each run of whitespace to a single space and trim both ends."""
    return F.trim(
        F.regexp_replace(
            null_to_empty(text), f"{WHITESPACE}{{2,}}|[{WHITESPACE}&&[^ ]]", " "
        )
    )


def strip(text: ColumnRef) -> Column:
    """Remove leading and trailing whitespace."""
    return F.regexp_extract(
        column(text), f"(?s){NON_WHITESPACE}(?:.*{NON_WHITESPACE})?", 0
    )


def words(text: ColumnRef) -> Column:
    """Split text into whitespace-separated words."""
    return matches(text, f"{NON_WHITESPACE}+")


def word_count(text: ColumnRef) -> Column:
    """Count the whitespace-separated words."""
    return F.size(words(text))


def text_stats(text: ColumnRef) -> dict[str, Column]:
    """Return ``n_chars`` and ``n_words``, both 0 for null."""
    return {"n_chars": F.length(null_to_empty(text)), "n_words": word_count(text)}


def length_ratio(source_word_count: ColumnRef, target_word_count: ColumnRef) -> Column:
    """Return the target-to-source word count ratio, adding 1 to the denominator to handle an empty source."""
    return column(target_word_count) / (column(source_word_count) + 1)


def tokens(text: ColumnRef, min_length: int = 1) -> Column:
    """Tokenize text into lowercase runs of letters, numbers and underscores of at least ``min_length`` characters."""
    return matches(F.lower(column(text)), f"[{WORD_CHARACTERS}]{{{min_length},}}")


def clean_text(text: ColumnRef) -> Column:
    """Lowercase text and remove URLs, dates, prices, numbers and punctuation."""
    cleaned = F.regexp_replace(F.lower(null_to_empty(text)), r"[\r\n]+", " ")
    for pattern in _NOISE_PATTERNS:
        cleaned = F.regexp_replace(cleaned, pattern, "")
    return F.trim(F.regexp_replace(cleaned, f"[^{WORD_CHARACTERS}]+", " "))


def to_latin1_mojibake(character: str) -> str:
    """Return the mojibake produced by decoding a character's UTF-8 bytes as Latin-1."""
    return character.encode("utf-8").decode("latin-1")


def normalize_chars(
    text: ColumnRef,
    replacements: Mapping[str, str] | None = None,
    char_folds: Mapping[str, str] | None = None,
    lower: bool = False,
) -> Column:
    """Apply ``replacements`` in order, map each group in ``char_folds`` to one character, then normalize whitespace."""
    result = null_to_empty(text)
    for old, new in (replacements or {}).items():
        result = F.replace(result, F.lit(old), F.lit(new))
    if char_folds:
        result = F.translate(
            result,
            "".join(char_folds),
            "".join(new * len(group) for group, new in char_folds.items()),
        )
    return (
        F.lower(normalize_whitespace(result)) if lower else normalize_whitespace(result)
    )


def remove_stopwords(
    token_array: ColumnRef,
    stopwords: Iterable[str],
    keep: Iterable[str] = (),
    min_length: int = 3,
) -> Column:
    """Remove short tokens and any stop words not listed in ``keep``, preserving order and duplicates."""
    excluded_words = sorted(set(stopwords) - set(keep))
    return F.filter(
        column(token_array),
        lambda token: (F.length(token) >= min_length) & ~token.isin(excluded_words),
    )


def strip_suffixes(
    text: ColumnRef, suffixes: Sequence[str], min_stem_length: int = 3
) -> Column:
    """Stem each space-separated word by removing the longest suffix that leaves ``min_stem_length`` characters."""
    suffix_pattern = "|".join(rf"\Q{suffix}\E" for suffix in suffixes)
    return F.regexp_replace(
        column(text),
        f"(?<![^ ])([^ ]{{{min_stem_length},}}?)(?:{suffix_pattern})(?![^ ])",
        "$1",
    )


def word_ngrams(token_array: ColumnRef, sizes: Iterable[int]) -> Column:
    """Return all word n-grams of the given sizes as space-joined strings."""

    def build_ngrams(items: Column, size: int) -> Column:
        if size == 1:
            return items
        start_indices = index_range(F.size(items) - (size - 1))
        return F.transform(
            start_indices,
            lambda start: F.concat_ws(
                " ", *(items[start + offset] for offset in range(size))
            ),
        )

    return evaluate_once(
        column(token_array),
        lambda items: F.concat(*(build_ngrams(items, size) for size in sizes)),
    )


def char_ngrams(
    normalized_text: ColumnRef, sizes: Iterable[int], word_bounded: bool = False
) -> Column:
    """Return all character n-grams of the given sizes (2 or more) from whitespace-normalized text.

    With ``word_bounded``, each word is padded with a space on both sides and n-grams do not span words.
    """
    text = column(normalized_text)
    if word_bounded:
        text = F.when(text != "", F.concat(F.lit(" "), text, F.lit(" ")))
    inner_pattern = "[^ ]" if word_bounded else "."
    return F.concat(
        *(
            matches(text, f"(?s)(?=(.{inner_pattern}{{{size - 2}}}.)).", 1)
            for size in sizes
        )
    )


def keyword_label(
    text: ColumnRef, rules: Mapping[str, Sequence[str]], default: str | None = None
) -> Column:
    """Return the first label with a keyword that is a substring of the lowercased text, or ``default``."""

    def match_label(lowered_text: Column) -> Column:
        cases = [
            (any_of(lowered_text.contains(word) for word in keywords), label)
            for label, keywords in rules.items()
        ]
        return first_match(cases).otherwise(default)

    return evaluate_once(F.lower(null_to_empty(text)), match_label)
