"""Near-duplicate detection using MinHash LSH over word shingles.

1. Sketch each text using one-permutation hashing with optimal densification (Shrivastava,
   "Optimal densification for fast and accurate minwise hashing", 2017). Exact duplicates collapse
   into one node, and each band of its signature is hashed to an LSH bucket.
2. For a bucket of n nodes, generate n - 1 candidate edges: a star graph centered on the most
   connected node. Verify each edge against the full shingle sets.
3. Star edges miss pairs that are similar to each other but not to any center. To recover them, run
   an exact similarity join on nodes in buckets that still span multiple components. This avoids
   having to cap bucket sizes.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.llm.annotations import annotate
from feedlake.llm.corpus import (
    content_digest,
    repartition_if_small,
    get_unused_column_name,
    sanitize_text,
)
from feedlake.llm.prefix_filter import find_cross_component_pairs, passes_size_filter
from feedlake.llm.tasks import as_lists, make_batch_udf, distinct, counts_to_offsets
from feedlake.llm.words import MULTIPLIER, SPLIT_AT_WHITESPACE, Words, splitmix64
from feedlake.operators.graphs import connected_components
from feedlake.operators.joins import broadcast_if_small, join_lookup
from feedlake.runtime.workspace import materialize

_HASHES = pa.list_(pa.int64())
_SKETCH = pa.struct([("size", pa.int64()), ("buckets", _HASHES)])


@dataclass(frozen=True)
class MinHashConfig:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Two texts are near-duplicates if their shingle sets (`shingle_words` consecutive words per
    shingle) have a Jaccard similarity of at least `percent` percent. With the defaults, LSH misses
    about 1 in 100,000 pairs at the threshold, and a negligible fraction of more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    bands: int = 32
    bins_per_band: int = 5

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield sorted, distinct 64-bit shingle hashes per text. A short text forms one shingle."""
        words = Words(texts, SPLIT_AT_WHITESPACE)
        width, counts = self.shingle_words, words.counts
        padded = np.insert(words.hashes(), np.repeat(words.offsets[1:], width - 1), 0)
        shingles = np.zeros(len(padded) - width + 1, np.uint64)
        for offset in range(width):
            shingles = shingles * MULTIPLIER + padded[offset : offset + len(shingles)]
        shingles = splitmix64(shingles)
        sizes = np.where(counts, np.maximum(counts - width + 1, 1), 0)
        for start, size in zip(
            counts_to_offsets(counts + width - 1).tolist(), sizes.tolist()
        ):
            yield distinct(shingles[start : start + size])

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the minimum hash per equal-width bin, filling empty bins by probing other bins."""
        bin_edges, probe_ranks = _build_bin_tables(self.bands * self.bins_per_band)
        bin_starts = np.searchsorted(shingles, bin_edges)
        nonempty_bins = np.flatnonzero(
            bin_starts < np.append(bin_starts[1:], len(shingles))
        )
        return shingles[
            bin_starts[nonempty_bins[probe_ranks[:, nonempty_bins].argmin(axis=1)]]
        ]

    def sketches(self, texts: pa.Array) -> pa.Array:
        shingle_sets = list(self.sets(texts))
        sizes = np.array([len(shingles) for shingles in shingle_sets])
        signatures = np.array(
            [self.signature(s) for s in shingle_sets if len(s)], np.uint64
        )
        buckets = np.arange(self.bands, dtype=np.uint64)
        for bins in np.moveaxis(
            signatures.reshape(-1, self.bands, self.bins_per_band), 2, 0
        ):
            buckets = splitmix64(buckets + bins)
        bucket_lists = as_lists(
            buckets.reshape(-1).view(np.int64), np.where(sizes, self.bands, 0)
        )
        return pa.StructArray.from_arrays(
            [pa.array(sizes), bucket_lists], fields=list(_SKETCH)
        )

    def listed_sets(self, texts: pa.Array) -> pa.Array:
        shingle_sets = list(self.sets(texts))
        return as_lists(
            np.concatenate(shingle_sets).view(np.int64), list(map(len, shingle_sets))
        )

    def are_linked(self, texts_a: pa.Array, texts_b: pa.Array) -> pa.Array:
        def meets_threshold(left: np.ndarray, right: np.ndarray) -> bool:
            union_size = len(distinct(np.concatenate([left, right])))
            return (
                100 * (len(left) + len(right) - union_size) >= self.percent * union_size
            )

        return pa.array(
            map(meets_threshold, self.sets(texts_a), self.sets(texts_b)), pa.bool_()
        )


@cache
def _build_bin_tables(n_bins: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each bin's lower edge and the rank of every bin in its fixed random probe order."""
    pair_ids = np.arange(1, n_bins**2 + 1, dtype=np.uint64).reshape(n_bins, n_bins)
    sort_keys = splitmix64(pair_ids * MULTIPLIER)
    np.fill_diagonal(sort_keys, 0)
    probe_ranks = (
        sort_keys.argsort(axis=1).argsort(axis=1).astype(np.min_scalar_type(n_bins))
    )
    return (
        np.arange(n_bins, dtype=np.uint64) * np.uint64((2**64 - 1) // n_bins),
        probe_ranks,
    )


def find_near_duplicate_groups(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Assign each row to a near-duplicate group.

    Returns `doc_id`, the text's `digest`, `n_shingles`, `component_id` and `kept`. `component_id`
    is the minimum ID in the row's connected component, and `kept` marks the rows with that ID.

    Text is split on ASCII whitespace, with A-Z lowercased. Texts without words match nothing, not
    even exact duplicates. Duplicate rows get the same result, and a null ID is kept only if its
    group has no non-null ID.
    """
    docs = docs.select("doc_id", sanitize_text().alias("text"))
    digest = content_digest(F.col("text")).alias("digest")
    sketch = make_batch_udf(docs.sparkSession, minhash.sketches, _SKETCH)("text").alias(
        "sketch"
    )
    sketches = materialize(
        repartition_if_small(docs)
        .select("doc_id", digest, sketch)
        .select("doc_id", "digest", "sketch.*")
    )
    members = _get_shared_bucket_members(sketches)
    candidates = materialize(
        members.selectExpr("node.digest", "true AS wanted").distinct()
    )
    texts = annotate(
        docs.select(digest, "text"), "wanted", F.col("digest"), candidates
    ).filter("wanted")
    components = _find_connected_components(
        members, materialize(texts.drop("wanted").distinct()), minhash
    )

    grouped = join_lookup(
        sketches.drop("buckets"), components, ["digest"], "left"
    ).withColumn(
        "component", F.when(F.col("size") > 0, F.coalesce("component", "digest"))
    )
    min_ids = grouped.groupBy("component").agg(
        F.expr("min(doc_id) AS least"), F.expr("count(*) n")
    )
    return join_lookup(
        grouped, min_ids.filter("n > 1"), ["component"], "left", "n"
    ).selectExpr(
        "doc_id",
        "digest",
        "size AS n_shingles",
        "coalesce(least, doc_id) AS component_id",
        "doc_id <=> coalesce(least, doc_id) AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, minhash: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Deduplicate `docs`, keeping the row with the smallest ID in each near-duplicate group.

    Ties on that ID are broken arbitrarily. Rows whose text has no words are always kept.
    """
    groups = find_near_duplicate_groups(docs, minhash).filter("n_shingles > 0")
    row_counts = groups.groupBy(
        F.struct("doc_id", "digest").alias("row"), "kept"
    ).count()
    duplicate_keys = materialize(
        row_counts.filter("NOT kept OR count > 1").select("row", "kept")
    )
    row_key = F.struct("doc_id", content_digest(sanitize_text()).alias("digest"))
    kept_col = get_unused_column_name(docs)
    flagged = annotate(docs, kept_col, row_key, duplicate_keys)
    unique_docs = flagged.filter(F.isnull(kept_col)).drop(kept_col)
    if duplicate_keys.filter("kept").isEmpty():
        return unique_docs
    ties = (
        flagged.filter(kept_col)
        .drop(kept_col)
        .select(row_key.alias("row"), F.struct("*").alias("whole"))
    )
    return unique_docs.union(ties.dropDuplicates(["row"]).select("whole.*"))


def _get_shared_bucket_members(sketches: DataFrame) -> DataFrame:
    """Return `bucket` and `node` for buckets that contain multiple distinct texts.

    Nodes sort by the total size of their shared buckets, descending. A document with many edited
    copies appears in all of their large buckets, so it is chosen as their center.
    """
    nodes = sketches.select("digest", "size", "buckets").distinct()
    node_buckets = nodes.select("digest", "size", F.explode("buckets").alias("bucket"))
    shared_buckets = node_buckets.groupBy("bucket").count().filter("count > 1")
    rank = F.expr("-sum(count) OVER (PARTITION BY digest)").alias("rank")
    members = join_lookup(node_buckets, shared_buckets, ["bucket"], frequency="count")
    return materialize(
        members.select("bucket", F.struct(rank, "digest", "size").alias("node"))
    )


def _find_connected_components(
    members: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Map each matched text's `digest` to its `component`, identified by one member's digest."""
    centers = members.groupBy("bucket").agg(
        F.min("node").alias("centre"), F.count("*").alias("n")
    )
    leaves = join_lookup(members, materialize(centers), ["bucket"], frequency="n")
    leaves = leaves.filter("node != centre")
    edges = leaves.selectExpr("node AS a", "centre AS b")
    edges = edges.filter(
        passes_size_filter(F.col("a.size"), F.col("b.size"), minhash.percent)
    )
    node_components = connected_components(
        _verify_pairs(edges.distinct(), texts, minhash)
    )
    components = node_components.selectExpr(
        "node.digest AS digest", "component.digest AS component"
    )

    shingles_udf = make_batch_udf(members.sparkSession, minhash.listed_sets, _HASHES)
    unresolved = texts.join(
        broadcast_if_small(_find_unresolved_texts(leaves, components)), "digest"
    )
    shingle_sets = unresolved.select(
        "digest", "component", shingles_udf("text").alias("tokens")
    )
    missed_edges = _verify_pairs(
        find_cross_component_pairs(shingle_sets, minhash.percent), texts, minhash
    )
    if missed_edges.isEmpty():
        return components
    merged = connected_components(
        missed_edges.selectExpr("a.component AS a", "b.component AS b")
    )
    remapped = join_lookup(
        components, merged.toDF("component", "merged"), ["component"], "left"
    )
    remapped = remapped.selectExpr("digest", "coalesce(merged, component) AS component")
    return materialize(remapped.union(merged).distinct())


def _find_unresolved_texts(leaves: DataFrame, components: DataFrame) -> DataFrame:
    """Return non-center nodes that share a bucket with a non-center node of another component."""
    members = join_lookup(
        leaves.select("bucket", "node.digest"), components, ["digest"], "left"
    )
    members = members.withColumn("component", F.coalesce("component", "digest"))
    bucket_stats = members.groupBy("bucket").agg(
        (F.min("component") != F.max("component")).alias("is_split"),
        F.count("*").alias("n"),
    )
    unresolved = join_lookup(
        members, bucket_stats.filter("is_split"), ["bucket"], frequency="n"
    )
    return materialize(unresolved.select("digest", "component").distinct())


def _verify_pairs(
    pairs: DataFrame, texts: DataFrame, minhash: MinHashConfig
) -> DataFrame:
    """Filter candidate `pairs(a, b)` by the exact Jaccard similarity of their shingle sets.

    Side `b` may be the center of a very large bucket, making it a skewed join key. It is joined
    last, when each pair already includes one text, so that adaptive query execution sees the true
    size of the skewed partition and splits it.
    """
    for side in "ab":
        text_lookup = broadcast_if_small(texts.toDF(f"digest_{side}", f"text_{side}"))
        pairs = pairs.join(
            text_lookup, F.col(f"{side}.digest") == F.col(f"digest_{side}")
        )
    is_similar_udf = make_batch_udf(pairs.sparkSession, minhash.are_linked, pa.bool_())
    return materialize(
        pairs.filter(is_similar_udf("text_a", "text_b")).select("a", "b")
    )
