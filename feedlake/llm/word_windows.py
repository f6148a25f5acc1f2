"""Encode sliding word windows as bytes for use in byte-level duplicate detection."""

import numpy as np
import pyarrow as pa

from feedlake.llm.anchors import hash_spans
from feedlake.llm.tasks import as_lists, expand_groups, counts_to_offsets, run_starts
from feedlake.llm.words import SPLIT_AT_WHITESPACE, Words, splitmix64

#: Each word is encoded as its 64-bit hash.
WORD_BYTES = 8
SPAN = pa.struct({"start": pa.int32(), "end": pa.int32()})

_NO_WORD = 0


class WordWindows:
    """Encodes each text as a byte string containing each distinct `width`-word window once.

    A window that occurs twice across these strings therefore appears in two different texts.
    Repeats within a text split its string into segments, each terminated by a sentinel that
    matches no word.
    """

    def __init__(self, texts: pa.Array, width: int):
        words = Words(texts, SPLIT_AT_WHITESPACE)
        self._width, self._hashes = width, words.hashes()
        self._text, self._start = expand_groups(np.maximum(words.counts - width + 1, 0))
        positions = words.offsets[self._text] + self._start
        salts = splitmix64(np.arange(len(texts), dtype=np.uint64))
        salted_hashes = hash_spans(self._hashes, width)[positions] + salts[self._text]
        # Dictionary encoding assigns IDs to distinct windows in order of first occurrence.
        self._kind = pa.array(salted_hashes).dictionary_encode().indices.to_numpy()
        first_idx = run_starts(np.maximum.accumulate(self._kind))
        text_idx = self._text[first_idx]
        positions = positions[first_idx]
        segment_starts = run_starts(positions - np.arange(len(first_idx)) + text_idx)
        self._piece_at = positions[segment_starts]
        self._n_windows = np.diff(segment_starts, append=len(first_idx))
        self._pieces = counts_to_offsets(self._n_windows + width)
        self._offsets = self._pieces[
            np.searchsorted(text_idx[segment_starts], np.arange(len(texts) + 1))
        ]

    def strings(self) -> pa.Array:
        """Return the encoded strings at `WORD_BYTES` per word, empty for texts with no window."""
        segment_idx, offsets = expand_groups(np.diff(self._pieces))
        hashes = self._hashes.take(self._piece_at[segment_idx] + offsets, mode="clip")
        hashes[self._pieces[1:] - 1] = _NO_WORD
        buffers = [None, pa.py_buffer(self._offsets * WORD_BYTES), pa.py_buffer(hashes)]
        return pa.Array.from_buffers(pa.large_binary(), len(self._offsets) - 1, buffers)

    def covered(self, start_ranges: pa.Array) -> pa.Array:
        """Return each text's merged word spans covered by windows starting in `start_ranges`.

        `start_ranges` lists byte ranges in each text's encoded string. All occurrences of a matched
        window in that text are included.
        """
        ranges = start_ranges.flatten()
        base_offsets = self._offsets[start_ranges.value_parent_indices().to_numpy()]
        deltas = np.zeros(self._pieces[-1] + 1, np.int32)
        for bound, delta in (("start", 1), ("end", -1)):
            np.add.at(
                deltas,
                base_offsets - (-ranges.field(bound).to_numpy() // WORD_BYTES),
                delta,
            )
        segment_idx, offsets = expand_groups(self._n_windows)
        is_matched = (np.cumsum(deltas) > 0)[self._pieces[segment_idx] + offsets][
            self._kind
        ]
        text_idx = self._text[is_matched]
        starts = self._start[is_matched]
        first_idx = run_starts(
            text_idx + np.cumsum(np.diff(starts, prepend=0) > self._width)
        )
        bounds = starts[first_idx], np.maximum.reduceat(starts, first_idx) + self._width
        spans = pa.StructArray.from_arrays(
            [b.astype(np.int32) for b in bounds], fields=list(SPAN)
        )
        return as_lists(
            spans, np.bincount(text_idx[first_idx], minlength=len(start_ranges))
        )
