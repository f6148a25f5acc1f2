"""Anchor selection: the minimum-hash substring of a given length in each sliding byte window.

Identical windows have the same anchor at the same relative offset, regardless of their position,
and adjacent windows usually share an anchor (Schleimer, Wilkerson and Aiken, "Winnowing", 2003).
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedlake.llm.tasks import distinct, flatten_bytes, run_starts
from feedlake.llm.words import MULTIPLIER

#: Number of windows scanned per chunk, sized to keep the working arrays in the CPU cache.
_SCAN_WINDOWS = 2**14
_POSITION_MASK = np.uint64(2**32 - 1)


class AnchorRuns(NamedTuple):
    """Runs of windows in string `row` that start in [`start`, `end`) and share `anchor_at`."""

    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    anchor_at: np.ndarray
    anchor: np.ndarray


def find_anchor_runs(
    strings: pa.Array, window_size: int, anchor_length: int
) -> AnchorRuns:
    """Return the anchor runs for all windows of `strings`, breaking ties by leftmost position.

    Every string must be at least `window_size` bytes long.
    """
    chunk_runs = AnchorRuns(
        *map(
            np.concatenate,
            zip(*_iter_runs_by_chunk(strings, window_size, anchor_length)),
        )
    )
    first_indices = run_starts((chunk_runs.row << 32) + chunk_runs.anchor_at)
    runs = AnchorRuns(*(column[first_indices] for column in chunk_runs))
    return runs._replace(end=np.maximum.reduceat(chunk_runs.end, first_indices))


def _iter_runs_by_chunk(
    strings: pa.Array, window_size: int, anchor_length: int
) -> Iterator[AnchorRuns]:
    data, offsets = flatten_bytes(strings)
    for chunk_start in range(0, len(data) - window_size + 1, _SCAN_WINDOWS):
        chunk = data[
            chunk_start : chunk_start + _SCAN_WINDOWS + window_size - 1
        ].astype(np.uint64)
        hashes = hash_spans(chunk + 1, anchor_length)
        packed_keys = (hashes & ~_POSITION_MASK) | np.arange(
            len(hashes), dtype=np.uint64
        )
        minima = _reduce_spans(packed_keys, window_size - anchor_length + 1, np.minimum)
        boundaries = (
            offsets[
                slice(
                    *np.searchsorted(offsets, [chunk_start, chunk_start + len(minima)])
                )
            ]
            - chunk_start
        )
        starts = distinct(np.concatenate([run_starts(minima), boundaries]))
        row = np.searchsorted(offsets, starts + chunk_start, "right") - 1
        ends = np.minimum(
            np.append(starts[1:], len(minima)),
            offsets[row + 1] - chunk_start - window_size + 1,
        )
        positions = (minima[starts] & _POSITION_MASK).astype(np.int64)
        shift = chunk_start - offsets[row]
        runs = (
            row,
            starts + shift,
            ends + shift,
            positions + shift,
            hashes[positions].view(np.int64),
        )
        is_within_string = starts < ends
        yield AnchorRuns(*(column[is_within_string] for column in runs))


def hash_spans(values: np.ndarray, span_length: int) -> np.ndarray:
    """Compute a 64-bit hash of each sliding window of `span_length` values."""
    return _reduce_spans(values, span_length, _combine_hashes) * MULTIPLIER


def _reduce_spans(
    values: np.ndarray, span_length: int, combine: Callable
) -> np.ndarray:
    """Reduce each sliding window of `span_length` values by doubling spans, which may overlap."""
    covered = 1
    while covered < span_length:
        step = min(covered, span_length - covered)
        values = combine(values[:-step], values[step:])
        covered = covered + step
    return values


def _combine_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mixed = left * MULTIPLIER
    mixed ^= mixed >> 29
    mixed += right
    return mixed
