"""Exact substring deduplication: remove every long byte sequence that is repeated in the corpus.

Repeated windows are detected from a suffix array with its Burrows-Wheeler transform and LCP array,
built column by column (`collection_bwt`). Construction takes one iteration per symbol of the
longest string, so Spark first splits the corpus into many small collections of short strings:

1. Equal windows have the same anchor, so windows whose anchor occurs only once are filtered out.
2. Consecutive windows with the same anchor form a segment, less than two windows long. Segments are
   shuffled by anchor, and each task builds collections from complete anchor groups.
3. An anchor that is too frequent for one task is salted. Each of its shards is searched and emits
   one representative per distinct window. These form a much smaller corpus, which is searched
   recursively with longer anchors. Nothing is capped or dropped.

The same search finds passages that texts share word for word, regardless of their byte length, by
encoding every word as a fixed number of bytes (`word_windows`).
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.llm import corpus, tasks
from feedlake.llm.anchors import AnchorRuns, find_anchor_runs
from feedlake.llm.annotations import annotate
from feedlake.llm.equal_windows import SegmentCollection, WindowRanges
from feedlake.llm.word_windows import SPAN, WORD_BYTES, WordWindows
from feedlake.operators.joins import broadcast_if_small, join_lookup
from feedlake.runtime import files
from feedlake.runtime.workspace import materialize, scratch_folder

_RUN = pa.struct({"anchor": pa.int64(), "start": pa.int32(), "end": pa.int32()})
_SEGMENT_SCHEMA = pa.schema(
    {
        "anchor": pa.int64(),
        "anchor_at": pa.int32(),
        "n_shards": pa.int64(),
        "digest": pa.binary(),
        "start": pa.int32(),
        "data": pa.binary(),
    }
)
_MATCH_SCHEMA = pa.schema(
    {"digest": pa.binary(), "start": pa.int32(), "end": pa.int32(), "data": pa.binary()}
)
#: Shard counts are powers of this value, so that adjacent anchors usually get the same count.
_SHARD_STEP = 8

#: Encodes strings on the fly for the search, so the encoded strings are never stored in full.
_Encoder = Callable[[pa.Array], pa.Array]


@dataclass(frozen=True)
class RepeatSearchConfig:
    """`window` is the minimum repeat length in bytes. The other fields only affect performance."""

    window: int = 400
    max_segments_per_anchor: int = 1024
    collection_bytes: int = 2**23

    def anchor_length(self, level: int) -> int:
        """Return the anchor length. Short anchors yield few segments; long ones split hot keys."""
        lengths = max(self.window // 6, 1), self.window - self.window // 8, self.window
        return lengths[min(level, 2)]

    def crowd(self, level: int) -> int:
        """Return the number of segments above which an anchor is salted.

        Once anchors reach their maximum length, it doubles per level to guarantee termination.
        """
        return self.max_segments_per_anchor * 2 ** max(level - 2, 0)


def remove_repeats(
    docs: DataFrame,
    config: RepeatSearchConfig = RepeatSearchConfig(),
    passage_words: int | None = None,
) -> DataFrame:
    """Add `removed_spans`, as UTF-8 byte ranges [`start`, `end`), and the remaining `kept_bytes`.

    A byte is removed if a window covering it also occurs anywhere else: in another row, in a
    duplicate row, or in the same text, overlapping or not. All occurrences are removed, and windows
    never cross text boundaries. Spans are maximal and sorted; they may split a character, so
    `kept_bytes` is binary. Null texts and texts shorter than a window have no spans.

    If `passage_words` is set, a second search adds `shared_passages`: the maximal spans, in 0-based
    word offsets, covered by word n-grams of that length that also occur in another row. Words are
    split on ASCII whitespace and compared by 64-bit hash after lowercasing A-Z. This second search
    does not remove anything.
    """
    if config.window < 2:
        raise ValueError("a window has at least two bytes")
    if passage_words is not None and passage_words < 1:
        raise ValueError("a passage has at least one word")
    data = F.coalesce(F.col("text").cast("binary"), F.lit(b""))
    strings = corpus.repartition_if_small(docs.select(data.alias("data")))
    starts = _find_repeated_window_starts(strings, config, level=0)
    spans = _collect_span_lists(
        starts.withColumn("end", F.col("end") + config.window - 1)
    )
    if passage_words is None:
        annotated = annotate(docs, "removed_spans", corpus.content_digest(data), spans)
    else:
        shared_starts = _find_shared_window_starts(strings, config, passage_words)
        annotated = _with_spans_and_passages(
            docs, data, spans, shared_starts, passage_words
        )
    annotated = annotated.withColumn(
        "removed_spans", F.coalesce("removed_spans", F.array())
    )
    kept_parts = corpus.split_around_spans(data, F.col("removed_spans")).cast(
        "array<string>"
    )
    return annotated.withColumn(
        "kept_bytes", F.array_join(kept_parts, "").cast("binary")
    )


def _find_shared_window_starts(
    strings: DataFrame, config: RepeatSearchConfig, n_words: int
) -> DataFrame:
    """Return, per `digest`, the word-encoded start offsets of windows shared with another row."""
    word_config = replace(config, window=n_words * WORD_BYTES)
    return _collect_span_lists(
        _find_repeated_window_starts(
            strings, word_config, 0, lambda data: WordWindows(data, n_words).strings()
        )
    )


def _with_spans_and_passages(
    docs: DataFrame,
    data: Column,
    removed_spans: DataFrame,
    shared_starts: DataFrame,
    n_words: int,
) -> DataFrame:
    """Add `removed_spans` and `shared_passages` in one lookup to avoid shuffling the texts."""
    lookup = removed_spans.toDF("digest", "removed").join(
        shared_starts.toDF("digest", "starts"), "digest", "full"
    )
    lookup = materialize(
        lookup.select("digest", F.struct("removed", "starts").alias("found"))
    )
    passages_udf = tasks.make_batch_udf(
        docs.sparkSession,
        lambda texts, starts: WordWindows(texts, n_words).covered(starts),
        pa.list_(SPAN),
    )
    matches = F.col(temp_col := corpus.get_unused_column_name(docs))
    matched_data = F.when(matches["starts"].isNotNull(), data).otherwise(F.lit(b""))
    new_columns = {
        "removed_spans": matches["removed"],
        "shared_passages": passages_udf(matched_data, matches["starts"]),
    }
    return (
        annotate(docs, temp_col, corpus.content_digest(data), lookup)
        .withColumns(new_columns)
        .drop(temp_col)
    )


def _collect_span_lists(ranges: DataFrame) -> DataFrame:
    sorted_spans = F.sort_array(F.collect_list(F.struct("start", "end"))).alias("spans")
    return materialize(
        corpus.merge_spans(ranges, ["digest"]).groupBy("digest").agg(sorted_spans)
    )


def _find_repeated_window_starts(
    strings: DataFrame,
    config: RepeatSearchConfig,
    level: int,
    encode: _Encoder | None = None,
) -> DataFrame:
    """Return, per `digest`, the ranges of offsets in `data` at which repeated windows start."""
    window = config.window
    anchor_length = config.anchor_length(level)
    runs_udf = tasks.make_batch_udf(
        strings.sparkSession,
        lambda data: _build_anchor_run_lists(
            encode(data) if encode else data, window, anchor_length
        ),
        pa.list_(_RUN),
    )
    if not encode:
        strings = strings.filter(F.length("data") >= window)
    strings = strings.select(
        corpus.content_digest(F.col("data")).alias("digest"), "data"
    )
    run_lists = strings.select("digest", runs_udf("data").alias("runs")).filter(
        "size(runs) > 0"
    )
    digest_counts = materialize(run_lists.groupBy("digest", "runs").count())
    duplicate_ranges = digest_counts.filter("count > 1").selectExpr(
        "digest", "0 AS start", "element_at(runs, -1).end AS end"
    )
    runs = digest_counts.select("digest", F.inline("runs"))
    regions = _find_shared_anchor_regions(
        strings, runs, window, config.crowd(level), encode
    )
    segments = tasks.map_batches(
        regions, partial(_split_into_segments, window, anchor_length), _SEGMENT_SCHEMA
    )
    shard_results = materialize(_search_shards(segments, config))
    matches = duplicate_ranges.union(shard_results.filter("data IS NULL").drop("data"))
    if regions.filter("n_shards > 1").isEmpty():
        return matches
    return matches.union(
        _search_across_shards(
            shard_results.filter("data IS NOT NULL"), config, level + 1
        )
    )


def _find_shared_anchor_regions(
    strings: DataFrame,
    runs: DataFrame,
    window: int,
    max_segments: int,
    encode: _Encoder | None,
) -> DataFrame:
    """Return the regions (`data` at offset `start`) in which every window has a repeated anchor.

    `n_shards` is chosen so that each anchor has at most about `max_segments` segments per shard.
    """
    shared_anchors = runs.groupBy("anchor").count().filter("count > 1")
    exponent = F.ceil(
        F.log(float(_SHARD_STEP), F.greatest(F.col("count") / max_segments, F.lit(1)))
    )
    runs = join_lookup(runs, shared_anchors, ["anchor"], frequency="count")
    runs = runs.withColumn("n_shards", F.pow(_SHARD_STEP, exponent).cast("long"))
    candidate_ranges = materialize(
        corpus.merge_spans(runs.repartition("digest"), ["digest", "n_shards"])
        .groupBy("digest")
        .agg(F.collect_list(F.struct("n_shards", "start", "end")).alias("ranges"))
    )
    strings = annotate(strings, "ranges", F.col("digest"), candidate_ranges)
    if encode:
        encode_udf = tasks.make_batch_udf(strings.sparkSession, encode, pa.binary())
        strings = strings.filter("ranges IS NOT NULL").withColumn(
            "data", encode_udf("data")
        )
    region_expr = f"substring(data, start + 1, end - start + {window - 1}) AS data"
    return materialize(
        strings.select("digest", "data", F.inline("ranges"))
        .selectExpr("digest", "start", "n_shards", region_expr)
        .distinct()
    )


def _search_shards(segments: DataFrame, config: RepeatSearchConfig) -> DataFrame:
    """Return the window ranges repeated within each shard, plus cross-shard candidates.

    Only the candidates have a non-null `data` column.
    """
    spark = segments.sparkSession
    overlap = config.window - 1
    scratch_dir = files.qualify_path(spark, scratch_folder(spark))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for rows in _rebatch_by_shard(batches, config.collection_bytes):
            codes = rows["data"].dictionary_encode().indices.to_numpy()
            _, unique_indices, counts = np.unique(
                codes, return_index=True, return_counts=True
            )
            duplicate_indices = np.flatnonzero(counts[codes] > 1)
            n_windows = (
                pc.binary_length(rows["data"]).to_numpy()[duplicate_indices] - overlap
            )
            yield *_to_source_ranges(
                rows, WindowRanges(duplicate_indices, 0, n_windows)
            ), [None] * len(duplicate_indices)

            rows = rows.take(unique_indices)
            collection = SegmentCollection(
                rows["data"], rows["anchor_at"].to_numpy(), config.window
            )
            repeated, first_seen = collection.compare_windows(scratch_dir)
            yield *_to_source_ranges(rows, repeated), [None] * len(repeated.segment)

            is_salted = rows["n_shards"].to_numpy()[first_seen.segment] > 1
            first_seen = WindowRanges(*(column[is_salted] for column in first_seen))
            bounds = zip(
                rows["data"].take(first_seen.segment).to_pylist(),
                first_seen.start,
                first_seen.end,
            )
            yield *_to_source_ranges(rows, first_seen), [
                data[start : end + overlap] for data, start, end in bounds
            ]

    shard = F.xxhash64("anchor", F.pmod(F.xxhash64("digest", "start"), "n_shards"))
    partitioned = (
        segments.withColumn("shard", shard).drop("anchor").repartition("shard")
    )
    return tasks.map_batches(
        partitioned.sortWithinPartitions("shard"), search_partition, _MATCH_SCHEMA
    )


def _search_across_shards(
    candidates: DataFrame, config: RepeatSearchConfig, level: int
) -> DataFrame:
    """Search the candidates emitted by the shards and map matches back to their source strings."""
    spans = _collect_span_lists(
        _find_repeated_window_starts(candidates.select("data"), config, level)
    )
    return (
        candidates.select("digest", "start", corpus.content_digest(F.col("data")))
        .toDF("digest", "shift", "piece")
        .join(broadcast_if_small(spans.toDF("piece", "spans")), "piece")
        .select("digest", "shift", F.inline("spans"))
        .selectExpr("digest", "start + shift AS start", "end + shift AS end")
    )


def _to_source_ranges(rows: pa.RecordBatch, ranges: WindowRanges) -> tuple:
    """Convert segment-relative ranges to `digest`, `start` and `end` in the source strings."""
    offsets = rows["start"].to_numpy()[ranges.segment]
    return (
        rows["digest"].take(ranges.segment),
        ranges.start + offsets,
        ranges.end + offsets,
    )


def _build_anchor_run_lists(
    strings: pa.Array, window: int, anchor_length: int
) -> pa.Array:
    eligible_rows = np.flatnonzero(pc.binary_length(strings).to_numpy() >= window)
    if not len(eligible_rows):
        return pa.array([[]] * len(strings), pa.list_(_RUN))
    runs = find_anchor_runs(strings.take(eligible_rows), window, anchor_length)
    columns = [pa.array(getattr(runs, field.name), field.type) for field in _RUN]
    entries = pa.StructArray.from_arrays(columns, fields=list(_RUN))
    return tasks.as_lists(
        entries, np.bincount(eligible_rows[runs.row], minlength=len(strings))
    )


def _split_into_segments(
    window: int, anchor_length: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Split regions into segments and yield them in batches of bounded size."""
    batch_size = tasks.SLICE_BYTES // window + 1
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in tasks.iter_slices(batch["data"])
    ):
        strings, offsets = rows["data"].to_pylist(), rows["start"].to_numpy()
        all_runs = find_anchor_runs(rows["data"], window, anchor_length)
        for batch_start in range(0, len(all_runs.row), batch_size):
            runs = AnchorRuns(
                *(column[batch_start : batch_start + batch_size] for column in all_runs)
            )
            bounds = zip(
                runs.row.tolist(), runs.start.tolist(), (runs.end + window - 1).tolist()
            )
            yield (
                runs.anchor,
                runs.anchor_at - runs.start,
                rows["n_shards"].take(runs.row),
                rows["digest"].take(runs.row),
                runs.start + offsets[runs.row],
                [strings[row][start:end] for row, start, end in bounds],
            )


def _rebatch_by_shard(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Regroup shard-sorted rows into batches of about `target_bytes` without splitting a shard."""
    pending: list[pa.RecordBatch] = []
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in tasks.iter_slices(batch["data"])
    ):
        last_shard_start = int(tasks.run_starts(rows["shard"].to_numpy())[-1])
        if (
            last_shard_start
            and sum(part.nbytes for part in [*pending, rows]) >= target_bytes
        ):
            yield pa.concat_batches([*pending, rows[:last_shard_start]])
            pending, rows = [], rows[last_shard_start:]
        pending.append(rows)
    if pending:
        yield pa.concat_batches(pending)
