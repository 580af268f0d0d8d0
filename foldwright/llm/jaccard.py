"""Exact Jaccard similarity join and near-duplicate clustering on word shingles, using a grouped prefix join.

1. Exact duplicates are set aside, and each remaining document gets a prefix of its rarest shingles (see ``shingles``).
2. Documents with the same set size and prefix form a group, and the inverted index on prefix shingles holds only groups.
3. Pairs of groups that share a shingle are pruned by size and position filters.
4. The remaining pairs are expanded to document pairs and verified against the full shingle sets.

A cluster of n near duplicates has O(n^2) edges, but n - 1 are enough to connect it, so clustering runs steps 3 and 4
twice. The first pass compares each group only with the pivot group of each of its shingles, which connects most
clusters in linear work. The second joins all pairs that are still in different components, so no edge that would
change a component is missed.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from foldwright.functions.columns import column, index_range
from foldwright.llm.batches import text_bytes
from foldwright.llm.components import connected_components
from foldwright.llm.frames import (
    checkpoint_and_clean_shuffles,
    hash_partition_id,
    task_count,
    to_valid_text,
    row_as_struct,
)
from foldwright.llm.shingles import SHINGLE_DTYPE, build_ordered_shingle_sets
from foldwright.operators.joins import lookup_join
from foldwright.operators.ordering import top_k
from foldwright.runtime import checkpoint

# All rows of a key go to one task. If any key has more rows than this, the input is deduplicated first.
MAX_REPEATS = 100
# Target size of the shingle sets that a verification task holds in memory while it streams candidates.
LANE_BYTES = 16 * 2**20
# A shingle indexed for more components than this is salted to spread its pairs over several tasks.
COMPONENTS_PER_SALT = 128
# When computing all edges, larger groups are split into buckets of about this many members.
MEMBERS_PER_PART = 32
_EDGE_FIELDS = ["a", "b", "n_shared", "n_union"]


class JaccardJoinResult(NamedTuple):
    """The result of :func:`jaccard_join`. Exact duplicates are represented by their smallest id.

    ``members`` has each document's ``id``, ``n_shingles`` and ``representative``. ``links`` has one row per similar
    pair of representatives: ``a`` < ``b``, ``n_shared``, ``n_union`` and their ratio, ``similarity``.
    """

    members: DataFrame
    links: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with each document's degree, ``n_links``. Exact duplicates are counted, not paired."""
        copy_counts = checkpoint(
            self.members.groupBy("representative").agg(F.count("*").alias("n_copies"))
        )
        symmetric_edges = (
            self.links.select("a", "b")
            .union(self.links.select("b", "a"))
            .toDF("own", "representative")
        )
        neighbor_counts = lookup_join(
            symmetric_edges, copy_counts, ["representative"]
        ).select("own", "n_copies")
        totals = (
            copy_counts.union(neighbor_counts)
            .groupBy("representative")
            .agg(F.sum("n_copies").alias("n"))
        )
        n_links = (
            F.when(F.col("n_shingles") > 0, F.col("n") - 1)
            .otherwise(0)
            .alias("n_links")
        )
        return lookup_join(self.members, totals, ["representative"]).select(
            *self.members.columns, n_links
        )


def jaccard_join(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> JaccardJoinResult:
    """Return all similar pairs of distinct texts with their exact similarity, and each document's representative.

    Shingling, matching and edge cases are as in :func:`jaccard_components`. Prefer that function if clusters are
    enough: the number of pairs grows quadratically with cluster size, however evenly they are partitioned.
    """
    prefix_join, copies = _prepare_join(docs, width, threshold, key, text)
    originals = prefix_join.sizes.withColumn("representative", F.col("id"))
    members = _expand_exact_duplicates(originals, copies).withColumnRenamed(
        "size", "n_shingles"
    )
    endpoints = F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    similarity = (F.col("n_shared") / F.col("n_union")).alias("similarity")
    return JaccardJoinResult(
        members,
        checkpoint(prefix_join.links()).select(
            *endpoints, "n_shared", "n_union", similarity
        ),
    )


def jaccard_components(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Return one row per integer ``key`` with ``n_shingles`` and ``component_id``, the smallest key in its cluster.

    Text is split on ASCII whitespace, with A to Z lowercased. A document's shingle set holds its distinct n-grams of
    ``width`` words, or a single shingle of all its words if it has fewer. Two documents are connected if their Jaccard
    similarity is at least ``threshold``, compared using integer arithmetic. A null or blank text has an empty set and
    matches nothing. Rows with a null key are dropped. Rows that share a key are treated as one document with the union
    of their shingles.
    """
    prefix_join, copies = _prepare_join(docs, width, threshold, key, text)
    originals = prefix_join.sizes.join(prefix_join.components(), "id", "left")
    originals = checkpoint(
        originals.withColumn("component", F.coalesce("component", "id"))
    )
    component_id = F.when(F.col("size") == 0, F.col("id")).otherwise(F.col("component"))
    return (
        _expand_exact_duplicates(originals, copies)
        .select("id", "size", component_id)
        .toDF(key, "n_shingles", "component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    width: int = 5,
    threshold: float = 0.8,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Keep one unmodified row per cluster from :func:`jaccard_components`: the one with the smallest key."""
    components = jaccard_components(docs, width, threshold, key, text).toDF(
        "id", "size", "component"
    )
    rows = docs.select(
        column(key).cast("long").alias("id"),
        F.xxhash64(column(text)).alias("tie"),
        row_as_struct(docs),
    )
    canonical_rows = rows.join(components.where("id = component"), "id", "semi")
    return top_k(canonical_rows, ["tie"], 1, by=["id"]).select("row.*")


def _prepare_join(
    docs: DataFrame, width: int, threshold: float, key: str, text: str
) -> tuple[_GroupedPrefixJoin, DataFrame]:
    """Run step 1, returning the join over distinct texts and the exact duplicates found by :func:`_copies`."""
    threshold_ratio = Fraction(threshold).limit_denominator(10_000)
    if width < 1 or not 0 < threshold_ratio <= 1:
        raise ValueError("width must be positive, and threshold above 0 and at most 1")
    texts = docs.select(
        column(key).cast("long").alias("id"), to_valid_text(text).alias("text")
    ).where("id IS NOT NULL")
    digests = checkpoint(_compute_text_digests(texts))
    copies = checkpoint(_copies(digests))
    n_bytes, max_rows_per_key = digests.agg(F.sum("n_bytes"), F.max("n_rows")).first()
    if (max_rows_per_key or 0) > MAX_REPEATS:
        texts = texts.distinct()
    sets = checkpoint_and_clean_shuffles(
        build_ordered_shingle_sets(texts, copies, n_bytes or 0, width, threshold_ratio)
    )
    return _GroupedPrefixJoin(sets, threshold_ratio), copies


def _expand_exact_duplicates(originals: DataFrame, copies: DataFrame) -> DataFrame:
    """Return ``originals`` plus, for each exact duplicate, its original's row under the duplicate's ``id``."""
    duplicate_rows = copies.join(
        originals.withColumnRenamed("id", "original"), "original"
    )
    return originals.unionByName(duplicate_rows.drop("original"))


def _compute_text_digests(texts: DataFrame) -> DataFrame:
    """Aggregate ``n_rows``, ``n_bytes`` and the text ``digest`` per ``id``. The digest is null if the texts differ."""
    rows = texts.select(
        "id",
        F.unhex(F.sha2("text", 256)).alias("digest"),
        text_bytes("text").alias("n_bytes"),
    )
    common_digest = F.when(F.min("digest") == F.max("digest"), F.min("digest")).alias(
        "digest"
    )
    return rows.groupBy("id").agg(
        common_digest, F.count("*").alias("n_rows"), F.sum("n_bytes").alias("n_bytes")
    )


def _copies(digests: DataFrame) -> DataFrame:
    """Map the ``id`` of each exact duplicate to its ``original``, the smallest id with the same text."""
    duplicate_groups = (
        digests.groupBy("digest")
        .agg(F.min("id").alias("original"), F.count("*").alias("n"))
        .where("n > 1")
    )
    return (
        digests.join(checkpoint(duplicate_groups), "digest")
        .where("id != original")
        .select("id", "original")
    )


class _GroupedPrefixJoin:
    """Runs steps 2 to 4 on the output of :func:`build_ordered_shingle_sets`.

    Aggregates are checkpointed before being joined back, because Spark only splits skewed keys when both sides of a
    join are plain shuffles.
    """

    def __init__(self, sets: DataFrame, threshold: Fraction):
        self.threshold = threshold
        self.sizes = sets.select("id", "size")
        self.sets = sets.where(F.size("prefix") > 0)
        # Hash collisions are safe: colliding groups are expanded together, which adds candidates but loses none.
        signature = ["size", "n_unique", "prefix"]
        self.members = self.sets.select(
            "id", F.xxhash64(*signature).alias("group"), *signature
        )
        self.lanes = task_count(
            sets,
            self.sets.agg(F.sum("size")).first()[0],
            LANE_BYTES // SHINGLE_DTYPE.itemsize,
        )

    def components(self) -> DataFrame:
        """Return the ``id`` and ``component`` of every document with at least one edge."""
        initial_components = connected_components(
            self._verified(self._pairs_with_typical_groups())
        )
        cross_edges = self._verified(self._pairs_across(initial_components))
        return connected_components(
            cross_edges.select("a", "b").union(
                initial_components.select("component", "id")
            )
        )

    def links(self) -> DataFrame:
        """Return each edge once. Groups are split into buckets that act as components, so no task gets a large group."""
        members = self.members.select("id", "group")
        bucket_counts = members.groupBy("group").agg(
            F.ceil(F.count("*") / MEMBERS_PER_PART).alias("parts")
        )
        bucket_id = F.xxhash64("group", hash_partition_id(F.col("parts"), "id")).alias(
            "component"
        )
        buckets = checkpoint(
            lookup_join(members, bucket_counts, ["group"]).select("id", bucket_id)
        )
        intra_bucket_pairs = (
            buckets.toDF("a", "part")
            .join(buckets.toDF("b", "part"), "part")
            .where("a < b")
        )
        return self._verified(
            self._pairs_across(buckets).union(intra_bucket_pairs.select("a", "b"))
        )

    def _pairs_with_typical_groups(self) -> DataFrame:
        """Pair each group's members with the smallest id in the pivot group of each of its prefix shingles.

        A shingle's pivot (``typical``) is the group in which that shingle has the earliest position.
        """
        groups = self.members.groupBy("group", "size", "n_unique", "prefix").agg(
            F.min("id").alias("leader")
        )
        postings = _postings(checkpoint(groups))
        entry = F.struct("position", "leader", "size")
        pivots = postings.groupBy("shingle").agg(F.min(entry).alias("typical"))
        matches = postings.join(checkpoint(pivots), "shingle")
        group_pairs = (
            matches.where(self._may_link(entry, F.col("typical")))
            .select("group", "typical.leader")
            .distinct()
        )
        expanded = self.members.join(group_pairs, "group").where("id != leader")
        return expanded.select(F.col("leader").alias("a"), F.col("id").alias("b"))

    def _pairs_across(self, components: DataFrame) -> DataFrame:
        """Return all candidate document pairs that ``components`` does not already connect.

        Groups are split by component, and postings are aggregated into bounds per (shingle, component). A probe can
        then skip a whole component if it is the probe's own or none of its groups could reach the threshold.
        """
        labelled = self.members.join(components, "id", "left").withColumn(
            "component", F.coalesce("component", "id")
        )
        members = checkpoint(labelled)
        postings = _postings(checkpoint(members.drop("id").distinct()))
        entry = F.struct("size", "component", "group", "position")
        probes = postings.select("shingle", entry.alias("probe"))
        # The smaller set in a pair needs a higher overlap ratio, so indexing a shorter prefix is enough.
        indexed = postings.where(self._may_link(entry, entry)).select(
            "shingle", "component", entry.alias("entry")
        )

        bounds = indexed.groupBy("shingle", "component").agg(
            F.min("entry.size").alias("least_size"),
            F.max(_left(F.col("entry"))).alias("most_left"),
        )
        probe = F.col("probe")
        overlap = F.least(_left(probe), "most_left")
        may_match = (F.col("least_size") <= probe["size"]) & self._is_enough(
            overlap, probe["size"] + F.col("least_size")
        )
        candidates = _salted_join(probes, checkpoint(bounds)).where(
            (probe["component"] != F.col("component")) & may_match
        )

        matches = candidates.join(indexed, ["shingle", "component"])
        group_pairs = matches.where(
            (F.col("entry") < probe) & self._may_link(probe, F.col("entry"))
        ).select(
            F.struct("probe.group", "probe.component").alias("a_part"),
            F.struct("entry.group", "entry.component").alias("b_part"),
        )
        pairs = group_pairs.distinct()
        for side in ("a", "b"):
            side_members = members.select(
                F.col("id").alias(side),
                F.struct("group", "component").alias(f"{side}_part"),
            )
            pairs = pairs.join(side_members, f"{side}_part")
        return pairs.select("a", "b")

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the pairs that meet the threshold, with ``n_shared`` and ``n_union``.

        Each set is hashed to one partition (``lane``) as the build side. The set of ``a`` probes a partition once, with
        the list of its candidates there. This avoids copying sets for each pair and spreads a document with very many
        candidates across all partitions.
        """
        partition_id = hash_partition_id(self.lanes, "b").alias("lane")
        probes = pairs.groupBy(F.col("a").alias("id"), partition_id).agg(
            F.collect_set("b").alias("partners")
        )
        sets = self.sets.select("id", "size", "shared")
        build_side = sets.withColumn("lane", hash_partition_id(self.lanes, "id"))
        combined = build_side.unionByName(
            probes.join(sets, "id"), allowMissingColumns=True
        )
        ordered = combined.repartitionById(self.lanes, "lane").sortWithinPartitions(
            F.col("partners").isNotNull()
        )
        threshold = self.threshold
        schema = ", ".join(f"{name} long" for name in _EDGE_FIELDS)
        return ordered.mapInArrow(lambda batches: _compare(batches, threshold), schema)

    def _may_link(self, one: Column, other: Column) -> Column:
        """Apply the size and position filter: can two sets meet the threshold if this is their first shared shingle?"""
        return self._is_enough(
            F.least(_left(one), _left(other)), one["size"] + other["size"]
        )

    def _is_enough(self, overlap: Column, size_sum: Column) -> Column:
        return _meets_threshold(overlap, size_sum, self.threshold)


def _meets_threshold(
    overlap: Column | int, size_sum: Column | int, threshold: Fraction
) -> Column | bool:
    return overlap * threshold.denominator >= (size_sum - overlap) * threshold.numerator


def _left(entry: Column) -> Column:
    """Return the number of shingles remaining in the set, starting at the entry's position."""
    return entry["size"] - entry["position"]


def _postings(groups: DataFrame) -> DataFrame:
    """Return one row per group and prefix ``shingle``, with the shingle's ``position`` in the ordered set."""
    exploded = groups.select("*", F.posexplode("prefix").alias("place", "shingle"))
    return exploded.withColumn("position", F.col("n_unique") + F.col("place")).drop(
        "prefix", "n_unique", "place"
    )


def _salted_join(probes: DataFrame, bounds: DataFrame) -> DataFrame:
    """Join on ``shingle``, salting the ``bounds`` rows of skewed shingles and replicating probes to each salt."""
    salt_counts = checkpoint(
        bounds.groupBy("shingle").agg(
            F.ceil(F.count("*") / COMPONENTS_PER_SALT).alias("salts")
        )
    )
    salted = bounds.join(salt_counts, "shingle").withColumn(
        "salt", hash_partition_id(F.col("salts"), "component")
    )
    replicated = probes.join(salt_counts, "shingle").withColumn(
        "salt", F.explode(index_range(F.col("salts").cast("int")))
    )
    return replicated.drop("salts").join(salted.drop("salts"), ["shingle", "salt"])


def _compare(
    batches: Iterator[pa.RecordBatch], threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Buffer the partition's build-side sets, which arrive first, then intersect each probe with its candidates."""
    sets_by_id: dict[int, tuple[int, np.ndarray]] = {}
    for batch in batches:
        edges = []
        for row in zip(
            *batch.select(["id", "size", "shared", "partners"]).columns, strict=True
        ):
            doc_id, size, packed_shingles, candidate_ids = (
                value.as_py() for value in row
            )
            shingles = np.frombuffer(packed_shingles, SHINGLE_DTYPE)
            if candidate_ids is None:
                sets_by_id[doc_id] = size, shingles
            for candidate_id in candidate_ids or ():
                other_size, other = sets_by_id[candidate_id]
                overlap = np.count_nonzero(
                    other.take(other.searchsorted(shingles), mode="clip") == shingles
                )
                if _meets_threshold(int(overlap), size + other_size, threshold):
                    edges.append(
                        (doc_id, candidate_id, overlap, size + other_size - overlap)
                    )
        yield pa.record_batch(
            list(np.array(edges, np.int64).reshape(-1, len(_EDGE_FIELDS)).T.copy()),
            _EDGE_FIELDS,
        )
