"""Train a subword vocabulary with byte-pair encoding (BPE).

The corpus is first reduced to word counts. Each merge depends on the previous ones, so merges are speculated to learn
many per Spark job: the job applies a draft of the next merges to all words and sums each merge's delta to every pair
count. Replaying those deltas for the top pairs verifies the draft up to its first misprediction, corrects that merge,
and produces a better draft of the rest. The result is identical to sequential BPE.
"""

from __future__ import annotations

import heapq
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import islice, pairwise, takewhile
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import ColumnRef
from foldwright.functions.text import WHITESPACE, WORD_CHARACTERS, matches
from foldwright.runtime import checkpoint

# Special tokens that sequence models need in addition to the learned vocabulary.
RESERVED_TOKENS = ("[PAD]", "[UNK]", "[CLS]", "[SEP]", "[MASK]")
PASSES_PER_CHECKPOINT = 4
# Per-pass limits on the number of draft merges and the number of pairs whose deltas are collected.
GUESSED_MERGES, FOLLOWED_PAIRS = 2048, 6144
WORDS_PER_TASK = 10_000

Pair = tuple[str, str]
# Maps each pair to its count delta at each draft step. Step -1 holds its count before the draft is applied.
PairCountDeltas = Mapping[Pair, Mapping[int, int]]


class Merge(NamedTuple):
    left: str
    right: str
    count: int


@dataclass
class SubwordModel:
    """A token-to-id vocabulary and its merges, in the order they were learned."""

    size_limit: int
    vocabulary: dict[str, int]
    merges: list[Merge] = field(default_factory=list)
    passes: int = 0

    @property
    def room(self) -> int:
        return max(self.size_limit - len(self.vocabulary), 0)

    def extend(self, merges: Iterable[Merge]) -> None:
        """Append the merges from one pass, stopping when the vocabulary is full."""
        self.passes += 1
        for merge in takewhile(lambda _: self.room, merges):
            self.merges.append(merge)
            self.vocabulary.setdefault(merge.left + merge.right, len(self.vocabulary))


def train_bpe(
    corpus: DataFrame, text: ColumnRef, vocab_size: int = 5000
) -> SubwordModel:
    """Train a BPE model by merging the most frequent adjacent pair until the vocabulary is full or no pairs remain.

    Ties resolve to the lexicographically smallest pair.
    """
    pretokens = matches(text, f"[{WORD_CHARACTERS}]+|[^{WORD_CHARACTERS}{WHITESPACE}]+")
    word_counts = (
        corpus.select(F.explode(pretokens).alias("word")).groupBy("word").count()
    )
    words = checkpoint(
        word_counts.select(
            F.array_join(matches("word", "(?s)."), " ").alias("spelling"), "count"
        )
    )
    num_partitions = min(
        words.count() // WORDS_PER_TASK + 1,
        corpus.sparkSession.sparkContext.defaultParallelism,
    )
    words = (
        checkpoint(words.repartition(num_partitions, "spelling"))
        if num_partitions > words.rdd.getNumPartitions()
        else words
    )
    alphabet = words.select(F.explode(F.split("spelling", " "))).distinct()
    initial_tokens = [
        *RESERVED_TOKENS,
        *sorted(symbol for (symbol,) in alphabet.collect()),
    ]
    model = SubwordModel(
        vocab_size, {token: index for index, token in enumerate(initial_tokens)}
    )

    pending, draft = [], []
    while model.room and (deltas := _collect_top_pair_deltas(words, pending, draft)):
        verified, draft = verify_speculative_merges(
            draft, deltas, FOLLOWED_PAIRS, min(GUESSED_MERGES, model.room)
        )
        model.extend(verified)
        pending += [merge[:2] for merge in verified]
        if model.passes % PASSES_PER_CHECKPOINT == 0:
            words = checkpoint(_apply_merges(words, pending))
            pending = []
    return model


def verify_speculative_merges(
    draft: Sequence[Pair], deltas: PairCountDeltas, max_pairs: int, length: int
) -> tuple[list[Merge], list[Pair]]:
    """Return the verified next merges and a new draft of those that follow, at most ``length`` in total.

    ``deltas`` holds the ``max_pairs`` pairs with the highest count upper bounds, or all pairs if there are fewer. A
    merge is verified if all earlier ones matched the draft, so counts are exact, and no untracked pair can outrank it.
    """
    cutoff = max(
        (-sum(delta for delta in step_deltas.values() if delta > 0), pair)
        for pair, step_deltas in deltas.items()
    )
    candidates = list(islice(_iter_greedy_merges(draft, deltas), length))
    verified = []
    for merge, draft_pair in zip(candidates, [*draft, None], strict=False):
        if len(deltas) == max_pairs and (-merge.count, merge[:2]) > cutoff:
            break
        verified.append(merge)
        if merge[:2] != draft_pair:
            break
    # With an empty draft the top pair is always verified, so training cannot stall.
    return verified, (
        [merge[:2] for merge in candidates[len(verified) :]] if verified else []
    )


def compute_pair_deltas(
    words: Iterable[tuple[str, int]], pending: Sequence[Pair], draft: Sequence[Pair]
) -> Counter:
    """Compute count deltas per pair and ``draft`` step, after first applying the ``pending`` merges to ``words``."""
    steps_by_pair = _index_merge_steps([*pending, *draft])
    deltas = Counter()
    for word, count in words:
        pairs = []
        for step, symbols in _iter_segmentations(word, steps_by_pair, len(pending)):
            previous_pairs = pairs
            pairs = list(pairwise(symbols))
            for pair in pairs:
                deltas[pair, step] += count
            for pair in previous_pairs:
                deltas[pair, step] -= count
    return deltas


def _iter_greedy_merges(
    draft: Sequence[Pair], deltas: PairCountDeltas
) -> Iterator[Merge]:
    """Repeatedly yield the most frequent pair, assuming each merge changes the counts as it did in the draft."""
    deltas_by_step = defaultdict(list)
    for pair, step_deltas in deltas.items():
        for step, delta in step_deltas.items():
            deltas_by_step[step].append((pair, delta))
    steps_by_pair = _index_merge_steps(draft)
    counts = Counter()
    heap = []
    step = -1
    while True:
        for pair, delta in deltas_by_step[step]:
            counts[pair] += delta
            heapq.heappush(heap, (-counts[pair], pair))
        while heap and (heap[0][0] >= 0 or -heap[0][0] != counts[heap[0][1]]):
            heapq.heappop(heap)
        if not heap:
            return
        _, top_pair = heapq.heappop(heap)
        yield Merge(*top_pair, counts[top_pair])
        step = steps_by_pair[top_pair].pop(0) if steps_by_pair.get(top_pair) else None
        if step is None:
            counts[top_pair] = 0


def _collect_top_pair_deltas(
    words: DataFrame, pending: Sequence[Pair], draft: Sequence[Pair]
) -> PairCountDeltas:
    def compute_batch_deltas(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            deltas = compute_pair_deltas(
                zip(*batch.to_pydict().values(), strict=True), pending, draft
            )
            if rows := [
                (*pair, step, delta) for (pair, step), delta in deltas.items() if delta
            ]:
                yield pa.record_batch(
                    list(map(list, zip(*rows, strict=True))),
                    ["left", "right", "step", "change"],
                )

    partial_deltas = words.mapInArrow(
        compute_batch_deltas, "left string, right string, step long, change long"
    )
    total_deltas = partial_deltas.groupBy("left", "right", "step").agg(
        F.sum("change").alias("change")
    )
    upper_bound = F.sum(F.greatest("change", F.lit(0)))
    step_deltas = F.collect_list(F.struct("step", "change"))
    pairs = total_deltas.groupBy("left", "right").agg(
        upper_bound.alias("peak"), step_deltas["step"], step_deltas["change"]
    )
    top_pairs = (
        pairs.orderBy(F.desc("peak"), "left", "right").limit(FOLLOWED_PAIRS).collect()
    )
    return {
        (left, right): dict(zip(steps, delta_values, strict=True))
        for left, right, _, steps, delta_values in top_pairs
    }


def _apply_merges(words: DataFrame, merges: Sequence[Pair]) -> DataFrame:
    """Apply ``merges`` to each word and drop words reduced to a single symbol."""
    steps_by_pair = _index_merge_steps(merges)

    @F.arrow_udf("string")
    def merge_symbols(spellings: pa.Array) -> pa.Array:
        return pa.array(
            [
                " ".join(next(_iter_segmentations(word, steps_by_pair, len(merges)))[1])
                for word in spellings.to_pylist()
            ]
        )

    # Mark the UDF as nondeterministic so that Spark does not evaluate it a second time for the filter.
    return words.withColumn(
        "spelling", merge_symbols.asNondeterministic()("spelling")
    ).where(F.col("spelling").contains(" "))


def _index_merge_steps(merges: Sequence[Pair]) -> dict[Pair, list[int]]:
    """Map each pair to its indices in ``merges``. A pair can recur if another merge recreates one of its symbols."""
    steps_by_pair = {}
    for step, pair in enumerate(merges):
        steps_by_pair.setdefault(pair, []).append(step)
    return steps_by_pair


def _iter_segmentations(
    word: str, steps_by_pair: Mapping[Pair, list[int]], num_pending: int
) -> Iterator[tuple[int, list[str]]]:
    """Yield a word's symbols after the first ``num_pending`` merges (step -1), then after each merge that alters them."""
    symbols, last_step = word.split(" "), -1
    while True:
        candidates = [
            (pair_steps[bisect_right(pair_steps, last_step)], pair)
            for pair in pairwise(symbols)
            if (pair_steps := steps_by_pair.get(pair)) and pair_steps[-1] > last_step
        ]
        step, (left, right) = min(candidates, default=(num_pending, ("", "")))
        if step >= num_pending:
            yield max(last_step - num_pending, -1), symbols
        if not candidates:
            return
        # Pad each symbol with its own spaces so that a plain left-to-right replace merges every occurrence of the pair.
        padded = f" {'  '.join(symbols)} ".replace(
            f" {left}  {right} ", f" {left}{right} "
        )
        symbols, last_step = padded[1:-1].split("  "), step
