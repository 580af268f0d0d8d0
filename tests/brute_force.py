"""Brute-force reference implementations of the text and mask rules, used to verify job outputs."""

from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction
from itertools import groupby, pairwise, product

import numpy as np
import regex

from foldwright.functions.passages import LANGUAGE_HINTS

WORD_CHAR_PATTERN = r"[\p{L}\p{N}_]"


def words(text: str | None) -> list[str]:
    return regex.findall(r"\P{White_Space}+", text or "")


def clean_message(message: str | None) -> str:
    text = regex.sub(r"[\r\n]+", " ", (message or "").lower())
    date_patterns = [
        rf"\b\d{{1,2}}{sep}\d{{1,2}}{sep}\d{{2,4}}\b" for sep in ("/", "-", r"\.")
    ]
    currency_patterns = [r"r\$\s?\d+[.,]?\d*", r"\b\d+[.,]\d{2}\s?(reais?|real)\b"]
    for pattern in [
        r"(https?://|www\.)[a-z!$-_]+",
        *date_patterns,
        *currency_patterns,
        r"\b\d+\b",
    ]:
        text = regex.sub(
            pattern.replace(
                r"\b",
                f"(?:(?<={WORD_CHAR_PATTERN})(?!{WORD_CHAR_PATTERN})|(?<!{WORD_CHAR_PATTERN})(?={WORD_CHAR_PATTERN}))",
            ),
            "",
            text,
        )
    return " ".join(regex.findall(f"{WORD_CHAR_PATTERN}+", text))


def source_sentences(text: str | None) -> list[str]:
    sentences = [[]]
    for word in words(text):
        sentences[-1].append(word)
        if len(sentences[-1]) == 51 or (
            word.endswith("-ma") and len(sentences[-1]) > 5
        ):
            sentences.append([])
    return [sentence for sentence in map(" ".join, sentences) if len(sentence) > 10]


def target_sentences(text: str | None) -> list[str]:
    sentences = [
        sentence.strip()
        for sentence in regex.split(r"[.!?]+\p{White_Space}+", text or "")
    ]
    return [sentence for sentence in sentences if len(sentence) > 10] or (
        [text.strip()] if words(text) else []
    )


def aligned(source: str | None, target: str | None) -> list[tuple]:
    source_sents = source_sentences(source)
    target_sents = target_sentences(target)
    source_lengths, target_lengths = (
        [len(words(sentence)) for sentence in sentences]
        for sentences in (source_sents, target_sents)
    )
    i, j, pairs = 1, 1, []
    while i <= len(source_sents) and j <= len(target_sents):
        position_diff = Fraction(
            sum(source_lengths[:i]), sum(source_lengths)
        ) - Fraction(sum(target_lengths[:j]), sum(target_lengths))
        if abs(position_diff) < Fraction(1, 10):
            pairs.append(
                (
                    i,
                    j,
                    source_sents[i - 1],
                    target_sents[j - 1],
                    target_lengths[j - 1] / source_lengths[i - 1],
                )
            )
            i, j = i + 1, j + 1
        else:
            i, j = (i + 1, j) if position_diff < 0 else (i, j + 1)
    return pairs


def quotes(text: str | None) -> list[str]:
    patterns = ('"([^"]{10,500})"', '„([^"]{10,500})"', "«([^»]{10,500})»")
    spans = [
        span.strip()
        for pattern in patterns
        for span in regex.findall(pattern, text or "")
        if 21 <= len(span) <= 499
    ]
    return list(dict.fromkeys(spans))[:100]


def language(text: str) -> str:
    counts = Counter(
        {
            name: sum(hint in text.lower() for hint in hints)
            for name, hints in LANGUAGE_HINTS.items()
        }
    )
    (top_language, top_count), (_, second_count) = counts.most_common(2)
    return top_language if top_count > second_count else "english"


def mined(texts: list[dict], pages: list[dict]) -> list[tuple]:
    page_rows = [
        (page["pdf_name"], page["page_no"], page["page_text"] or "") for page in pages
    ]
    page_rows = [(*page, page[2].lower()) for page in sorted(page_rows)]
    results = []
    for text in texts:
        label, source = (text["catalog_label"] or "").lower(), text[
            "transliteration"
        ] or ""
        pdf_name, page_no, page_text, page_text_lower = next(
            (page for page in page_rows if label and label in page[3]),
            (None, None, "", ""),
        )
        first_words = (
            words(source.replace("<big_gap>", "").replace("<gap>", ""))[:5]
            if len(source) >= 10
            else []
        )
        matches = [
            (page_text_lower.find(word.lower()), index, len(word))
            for index, word in enumerate(first_words)
            if len(word) > 3
        ]
        for start, _, length in sorted(match for match in matches if match[0] >= 0)[:1]:
            nearby_quotes = quotes(
                page_text[max(start - 250, 0) : start + length + 250]
            )[:1]
            results += [
                (text["text_id"], pdf_name, page_no, quote, language(quote))
                for quote in nearby_quotes
                if quote
            ]
    return results


def learn_bpe_merges(texts: list[str | None], vocab_size: int) -> list[tuple]:
    pattern = rf"{WORD_CHAR_PATTERN}+|[^\p{{L}}\p{{N}}_\p{{White_Space}}]+"
    word_counts = Counter(
        word for text in texts for word in regex.findall(pattern, text or "")
    )
    symbols_by_word = {word: list(word) for word in word_counts}
    vocab = set("".join(word_counts))
    merges = []
    while len(vocab) + 5 < vocab_size:
        pair_counts = Counter()
        for word, symbols in symbols_by_word.items():
            for pair in pairwise(symbols):
                pair_counts[pair] += word_counts[word]
        if not pair_counts:
            break
        best_pair = min(pair_counts, key=lambda pair: (-pair_counts[pair], pair))
        merges.append((*best_pair, pair_counts[best_pair]))
        vocab.add("".join(best_pair))
        for symbols in symbols_by_word.values():
            for i in range(len(symbols)):
                if tuple(symbols[i : i + 2]) == best_pair:
                    symbols[i : i + 2] = ["".join(best_pair)]
    return merges


def bleu(reference: str, candidate: str | None) -> float:
    reference_tokens = words(reference.lower())
    candidate_tokens = words((candidate or "").lower())
    score = 1.0
    for n in range(1, 5):
        ngram_counts = [
            Counter(zip(*(tokens[start:] for start in range(n)), strict=False))
            for tokens in (candidate_tokens, reference_tokens)
        ]
        score *= (
            (ngram_counts[0] & ngram_counts[1]).total()
            / max(ngram_counts[0].total(), 1)
        ) ** 0.25
    return (
        score * min(math.exp(1 - len(reference_tokens) / len(candidate_tokens)), 1)
        if score
        else 0.0
    )


def is_malformed_mask(text: str | None) -> bool:
    return len(words(text)) % 2 == 1 or not all(
        regex.fullmatch("0*[1-9][0-9]*", token) for token in words(text)
    )


def decode_mask_pixels(text: str | None, n_pixels: int) -> set[int]:
    tokens = [] if is_malformed_mask(text) else words(text)
    runs = zip(map(int, tokens[::2]), map(int, tokens[1::2]), strict=True)
    return {
        pixel
        for start, length in runs
        for pixel in range(start, min(start + length, n_pixels + 1))
    }


def remove_small_regions(
    pixels: set[int], height: int, min_size: int
) -> tuple[int, int, int, str]:
    unvisited = {divmod(pixel - 1, height) for pixel in pixels}
    regions = []
    while unvisited:
        regions.append([unvisited.pop()])
        for column, row in regions[-1]:
            neighbors = unvisited.intersection(
                product((column - 1, column, column + 1), (row - 1, row, row + 1))
            )
            unvisited -= neighbors
            regions[-1] += neighbors
    large_regions = [region for region in regions if len(region) >= min_size]
    remaining_pixels = {
        column * height + row + 1 for region in large_regions for column, row in region
    }
    return (
        len(large_regions),
        len(regions) - len(large_regions),
        len(remaining_pixels),
        run_lengths(remaining_pixels),
    )


def run_lengths(pixels: set[int]) -> str:
    runs = [
        list(run)
        for _, run in groupby(
            enumerate(sorted(pixels)), key=lambda entry: entry[1] - entry[0]
        )
    ]
    return " ".join(f"{run[0][1]} {len(run)}" for run in runs)


def flood_fill(mask: np.ndarray) -> list[list[tuple[int, int]]]:
    """Return the (column, row) pixels of each 8-connected region, starting with its lowest-numbered pixel."""
    regions = []
    pixels = list(map(tuple, np.argwhere(mask.T).tolist()))
    unvisited = set(pixels)
    for seed in filter(unvisited.__contains__, pixels):
        unvisited.remove(seed)
        regions.append(region := [seed])
        for col, row in region:
            neighbors = unvisited & {
                (col + dx, row + dy) for dx in (-1, 0, 1) for dy in (-1, 0, 1)
            }
            unvisited -= neighbors
            region += neighbors
    return regions


def compute_region_boxes(mask: np.ndarray, margin: int) -> list[tuple]:
    """Return each region's first pixel number, area, and row and column bounds padded by ``margin``."""
    (height, width), boxes = mask.shape, []
    for region in flood_fill(mask):
        cols, rows = zip(*region, strict=True)
        row_bounds = max(min(rows) - margin, 0), min(max(rows) + margin, height - 1)
        col_bounds = max(min(cols) - margin, 0), min(max(cols) + margin, width - 1)
        boxes.append(
            (cols[0] * height + rows[0] + 1, len(region), *row_bounds, *col_bounds)
        )
    return boxes


def align_brute_force(
    truth: np.ndarray, pred: np.ndarray, max_shift: int
) -> tuple[int, float, np.ndarray]:
    """Return the best lag by direct cross-correlation, the mean offset, and the aligned prediction."""
    padded = np.pad(pred, max_shift)
    shifted = {
        lag: padded[max_shift - lag :][: len(pred)]
        for lag in range(-max_shift, max_shift + 1)
    }
    best_lag = max(shifted, key=lambda lag: truth @ shifted[lag])
    offset = float(np.mean(shifted[best_lag] - truth))
    return best_lag, offset, shifted[best_lag] - offset
