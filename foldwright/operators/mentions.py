"""Substring matching of labels against page text without a cross join."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import column, columns
from foldwright.operators.joins import lookup_join
from foldwright.runtime import checkpoint

# Maximum total number of characters in the broadcast matcher.
MATCHER_CHARACTERS = 4_000_000


def mention_join(
    items: DataFrame, label: str, pages: DataFrame, text: str, page_key: Sequence[str]
) -> DataFrame:
    """Add the key of the first page, in key order, whose text contains the item's label (case-insensitive).

    Each page is scanned once with an Aho-Corasick automaton. If the label set is too large to broadcast, the
    automaton indexes only label prefixes and emits candidate substrings. In both cases the candidates are verified
    by an equi-join with the labels, so the result is exact.
    """
    items = items.withColumn("_label", F.lower(column(label)))
    labels = checkpoint(items.select("_label").where(F.col("_label") != "").distinct())
    broadcast_matcher = items.sparkSession.sparkContext.broadcast(
        _build_matcher(labels)
    )

    @F.pandas_udf("array<string>")
    def find_candidates(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        automaton = broadcast_matcher.value

        def scan_page(page: str) -> list[str]:
            matches = automaton.iter(page) if len(automaton) else ()
            spans = (
                (end + 1 - prefix_length, lengths)
                for end, (prefix_length, lengths) in matches
            )
            return list(
                {
                    page[start : start + length]
                    for start, lengths in spans
                    for length in lengths
                }
            )

        for batch in batches:
            yield batch.map(scan_page, na_action="ignore")

    candidates = pages.select(
        *columns(page_key),
        F.explode(find_candidates(F.lower(column(text)))).alias("_label"),
    )
    first_pages = (
        candidates.groupBy("_label")
        .agg(F.min(F.struct(*columns(page_key))).alias("_page"))
        .select("_label", "_page.*")
    )
    return lookup_join(items, first_pages, ["_label"]).drop("_label")


def _build_matcher(labels: DataFrame) -> ahocorasick.Automaton:
    """Build an automaton over the labels, truncating them to prefixes if needed to fit ``MATCHER_CHARACTERS``.

    Each pattern stores its own length and the lengths of the labels it represents.
    """
    label_length = F.length("_label")
    total_size, prefix_length = labels.agg(
        F.sum(label_length), F.max(label_length)
    ).collect()[0]
    patterns = labels.select(
        F.col("_label").alias("beginning"), F.array(label_length).alias("lengths")
    )
    while (total_size or 0) > MATCHER_CHARACTERS and prefix_length > 1:
        prefix_length = prefix_length * 2 // 3
        by_prefix = labels.groupBy(
            F.substring("_label", 1, prefix_length).alias("beginning")
        )
        patterns = by_prefix.agg(F.collect_set(label_length).alias("lengths"))
        total_size = patterns.agg(
            F.sum(F.length("beginning") + F.size("lengths"))
        ).collect()[0][0]
    automaton = ahocorasick.Automaton()
    for row in patterns.toArrow().to_pylist():
        automaton.add_word(
            row["beginning"], (len(row["beginning"]), tuple(row["lengths"]))
        )
    automaton.make_automaton()
    return automaton
