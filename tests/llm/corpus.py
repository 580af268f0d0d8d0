"""Synthetic test texts and brute-force reference implementations of the operators."""

from __future__ import annotations

import random
import re
from collections.abc import Mapping
from fractions import Fraction
from functools import cache
from itertools import combinations

from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from foldwright.llm.tokenizing import vocabulary_path

BYTES = "byte_bpe_50k.json"
WORDS = "word_bpe_49k.json"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "1234 !!! ...",
    "no\u00a0break\u2003wide\u3000space \u00a0 \x1c x\u0085 y",
    "Café cafe\u0301 İstanbul ẞ ΟΔΟΣ \u212a",
    "\U0001f600\U0001f469\u200d\U0001f467 日本語の文 \x00 end",
    "we're it's they'll 're <|endoftext|> x<|startoftext|>y <|endof",
    "trailing  spaces   \n\n  and lines\r\n",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi ten ra su ve on"
) -> str:
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def collect_by_key(df: DataFrame, key: str = "doc_id") -> dict:
    rows = df.toArrow().to_pylist()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def token_ids(vocabulary: str, text: str | None) -> list[int]:
    return _load_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(re.sub("[A-Z]+", lambda match: match[0].lower(), text or ""))
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width + 1, 1))
        if words
    }


def brute_force_components(
    texts: Mapping[int, str | None], width: int, threshold: Fraction
) -> list[tuple]:
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles, 2):
        if (
            shingles[a]
            and components[a] != components[b]
            and len(shingles[a] & shingles[b])
            >= threshold * len(shingles[a] | shingles[b])
        ):
            min_label, max_label = sorted((components[a], components[b]))
            components = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in components.items()
            }
    return [(doc_id, len(shingles[doc_id]), components[doc_id]) for doc_id in shingles]


@cache
def _load_tokenizer(vocabulary: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_path(vocabulary))
