"""Find duplicate byte windows in a collection of segments using its suffix array."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlake.llm.collection_bwt import sort_suffixes
from feedlake.llm.tasks import flatten_bytes, run_starts

_SYMBOLS_PER_WINDOW = 12


class WindowRanges(NamedTuple):
    """Half-open ranges [`start`, `end`) of window start offsets within each `segment`."""

    segment: np.ndarray
    start: np.ndarray
    end: np.ndarray


class SegmentCollection:
    """Segments encoded as symbol strings, one symbol per byte block, aligned to each segment's anchor.

    Alignment gives identical windows the same block boundaries, so suffix sorting needs one
    iteration per block instead of per byte. Results remain byte-exact: a window may start a few
    bytes before a block boundary. Those leading bytes are the tail of the Burrows-Wheeler transform
    (BWT) symbol for the block's suffix, and the rest of the window is a prefix of that suffix.
    """

    def __init__(self, segments: pa.Array, anchor_offsets: np.ndarray, window: int):
        self._window = window
        self._width = max(window // _SYMBOLS_PER_WINDOW, 1)
        lengths = pc.binary_length(segments).to_numpy()
        left_pad = -anchor_offsets % self._width
        zero_pads = pa.array([bytes(n) for n in range(self._width)], segments.type)
        padding = zero_pads.take(left_pad), zero_pads.take(
            -(left_pad + lengths) % self._width
        )
        padded = pc.binary_join_element_wise(
            padding[0], segments, padding[1], zero_pads[0]
        )
        data, offsets = flatten_bytes(padded)
        self._offsets = offsets // self._width

        self._first_starts = offsets[:-1] + left_pad
        deltas = np.zeros(len(data) + 1, np.int8)
        (
            deltas[self._first_starts],
            deltas[self._first_starts + lengths - window + 1],
        ) = (1, -1)
        self._is_start = np.cumsum(deltas, dtype=np.int8).view(bool)

        encoded = _as_blocks(data.reshape(-1, self._width)).dictionary_encode()
        order = pc.sort_indices(encoded.dictionary)
        self._alphabet = flatten_bytes(encoded.dictionary.take(order))[0].reshape(
            -1, self._width
        )
        self._symbols = (
            _invert_permutation(order.to_numpy())[encoded.indices.to_numpy()] + 1
        )

    def compare_windows(self, folder: str) -> tuple[WindowRanges, WindowRanges]:
        """Return the ranges of duplicated windows and of each distinct window's first occurrence."""
        suffix_array, bwt, lcp = sort_suffixes(self._symbols, self._offsets, folder)
        lcp_bytes = self._shared_bytes(suffix_array, lcp)
        has_long_lcp = lcp_bytes > self._window - self._width
        is_candidate = has_long_lcp | np.roll(has_long_lcp, -1)
        block_offsets = suffix_array[is_candidate].astype(np.int64) * self._width
        lcp_bytes = lcp_bytes[is_candidate]

        tail_order = pc.sort_indices(_as_blocks(self._alphabet[:, ::-1])).to_numpy()
        reversed_blocks = self._alphabet[tail_order][:, ::-1]
        common_tail_bytes = np.append(
            0, _common_prefix_lengths(reversed_blocks[:-1], reversed_blocks[1:])
        )
        tail_ranks = _invert_permutation(tail_order)[bwt[is_candidate] - 1]

        is_duplicate = np.zeros_like(self._is_start)
        is_first = self._is_start.copy()
        for lead_bytes in range(self._width):
            valid_idx = np.flatnonzero(self._is_start[block_offsets - lead_bytes])
            remainder_groups = np.cumsum(lcp_bytes < self._window - lead_bytes)[
                valid_idx
            ]
            lead_groups = np.cumsum(common_tail_bytes < lead_bytes)[
                tail_ranks[valid_idx]
            ]
            group_keys = (remainder_groups << 32) + lead_groups
            order = np.argsort(group_keys, kind="stable")
            starts = block_offsets[valid_idx[order]] - lead_bytes
            group_starts = run_starts(group_keys[order])
            first_starts = np.minimum.reduceat(starts, group_starts).repeat(
                np.diff(group_starts, append=len(starts))
            )
            duplicate_idx = np.flatnonzero(starts != first_starts)
            is_duplicate[starts[duplicate_idx]] = is_duplicate[
                first_starts[duplicate_idx]
            ] = True
            is_first[starts[duplicate_idx]] = False
        return self._ranges(is_duplicate), self._ranges(is_first)

    def _ranges(self, mask: np.ndarray) -> WindowRanges:
        starts, ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        segment = np.searchsorted(self._first_starts, starts, "right") - 1
        return WindowRanges(
            segment, *(bound - self._first_starts[segment] for bound in (starts, ends))
        )

    def _shared_bytes(self, suffix_array: np.ndarray, lcp: np.ndarray) -> np.ndarray:
        """Convert longest common prefix (LCP) lengths to bytes, including partial symbol matches."""
        segment_ends = np.repeat(self._offsets[1:], np.diff(self._offsets))
        prev, curr = suffix_array[:-1], suffix_array[1:]
        in_bounds = (prev + lcp[1:] < segment_ends[prev]) & (
            curr + lcp[1:] < segment_ends[curr]
        )
        mismatches = (
            self._symbols[(starts + lcp[1:])[in_bounds]] - 1 for starts in (prev, curr)
        )
        lcp_bytes = lcp * self._width
        lcp_bytes[1:][in_bounds] += _common_prefix_lengths(
            *(self._alphabet[symbols] for symbols in mismatches)
        )
        return lcp_bytes


def _as_blocks(rows: np.ndarray) -> pa.Array:
    data = pa.py_buffer(np.ascontiguousarray(rows))
    return pa.Array.from_buffers(pa.binary(rows.shape[1]), len(rows), [None, data])


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the common prefix length in bytes for each pair of rows. Paired rows must differ."""
    return (left != right).argmax(axis=1).astype(np.int32)


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    ranks = np.empty(len(order), np.int32)
    ranks[order] = np.arange(len(order))
    return ranks
