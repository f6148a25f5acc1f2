"""Column-wise suffix sorting for large collections of short strings.

Round j inserts the length-j suffix of every string into the collection's Burrows-Wheeler transform
(BWT) and updates the adjacent longest common prefix (LCP) values (Cox, Garofalo, Rosone and
Sciortino, "Lightweight LCP construction for very large collections of strings", 2016). Suffixes are
never compared directly. Each round reads the previous round's spill file and writes its own, using
only sequential I/O.
"""

import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from feedlake.llm.tasks import open_storage

#: BWT sentinel for a suffix that spans its entire string. All other symbols are positive.
STRING_START = 0

_CHUNK_SUFFIXES = 2**16
_INT32_MAX = np.int32(np.iinfo(np.int32).max)


class Suffixes(NamedTuple):
    """Suffixes in sorted order.

    `place` is the start offset in the symbols (suffix array), `before` is the preceding symbol
    (BWT), and `common` is the length of the prefix shared with the previous suffix (LCP array).
    """

    place: np.ndarray
    before: np.ndarray
    common: np.ndarray


_SCHEMA = pa.schema([(name, pa.int32()) for name in Suffixes._fields])


class _RoundUpdates(NamedTuple):
    """One round's suffix inserts and LCP updates to existing suffixes, keyed by output rank."""

    new_ranks: np.ndarray
    new: Suffixes
    mended_ranks: np.ndarray
    mended_common: np.ndarray


class _Occurrences(NamedTuple):
    """Selected BWT entries. `least` is the minimum LCP since the previous selected entry."""

    ranks: np.ndarray
    place: np.ndarray
    symbol: np.ndarray
    least: np.ndarray


def sort_suffixes(symbols: np.ndarray, offsets: np.ndarray, folder: str) -> Suffixes:
    """Sort all suffixes of the non-empty strings `symbols[offsets[i]:offsets[i + 1]]`.

    Ties are broken by string index. Each round's spill file is written to `folder` and deleted
    as soon as it has been read.
    """
    n_strings = len(offsets) - 1
    preceding_symbols = np.roll(symbols, 1)
    preceding_symbols[offsets[:-1]] = STRING_START
    ends = offsets[1:].astype(np.int32)
    inserted = Suffixes(ends, symbols[ends - 1], np.zeros(n_strings, np.int32))
    inserted_ranks = np.arange(n_strings)
    # Suffix count per leading symbol after the next round; empty suffixes sort first.
    bucket_sizes = np.zeros(symbols.max() + 1, np.int64)
    bucket_sizes[STRING_START] = n_strings
    chunks: Iterable[Suffixes] = [inserted]
    while (is_active := inserted.before != STRING_START).any():
        insert_counts = np.bincount(
            inserted.before[is_active], minlength=len(bucket_sizes)
        )
        bucket_sizes += insert_counts
        spill_path = f"{folder}/round-{uuid.uuid4().hex}"
        occurrences = _find_occurrences(
            _spill_suffixes(chunks, spill_path), insert_counts > 0
        )
        updates = _extend_suffixes(
            occurrences,
            inserted_ranks[is_active],
            np.cumsum(bucket_sizes) - bucket_sizes,
            preceding_symbols,
        )
        chunks = _apply_updates(_consume_spill_file(spill_path), updates)
        inserted = updates.new
        inserted_ranks = updates.new_ranks
    return Suffixes(
        *(np.concatenate(column_chunks)[n_strings:] for column_chunks in zip(*chunks))
    )


def _spill_suffixes(chunks: Iterable[Suffixes], path: str) -> Iterator[Suffixes]:
    """Write suffix chunks to a new spill file, yielding each chunk unchanged."""
    filesystem, file_path = open_storage(path)
    with filesystem.open_output_stream(file_path) as sink, pa.ipc.new_stream(
        sink, _SCHEMA
    ) as writer:
        for chunk in chunks:
            writer.write_table(pa.table(list(chunk), schema=_SCHEMA), _CHUNK_SUFFIXES)
            yield chunk


def _consume_spill_file(path: str) -> Iterator[Suffixes]:
    """Yield suffix chunks from the previous round's spill file, then delete the file."""
    filesystem, file_path = open_storage(path)
    with filesystem.open_input_stream(file_path) as source:
        for batch in pa.ipc.open_stream(source):
            yield Suffixes(*(column.to_numpy() for column in batch.columns))
    filesystem.delete_file(file_path)


def _find_occurrences(
    chunks: Iterable[Suffixes], symbol_mask: np.ndarray
) -> _Occurrences:
    """Scan the BWT for the symbols in the next column; a round needs no other entries."""
    chunk_results = []
    n_seen = 0
    carried_min = _INT32_MAX
    for chunk in chunks:
        match_indices = np.flatnonzero(symbol_mask[chunk.before])
        min_lcp = np.minimum.reduceat(
            np.append(chunk.common, _INT32_MAX), np.append(0, match_indices + 1)
        )
        min_lcp[0] = min(min_lcp[0], carried_min)
        chunk_results.append(
            (
                match_indices + n_seen,
                chunk.place[match_indices],
                chunk.before[match_indices],
                min_lcp[:-1],
            )
        )
        n_seen = n_seen + len(chunk.place)
        carried_min = min_lcp[-1]
    return _Occurrences(*map(np.concatenate, zip(*chunk_results)))


def _extend_suffixes(
    occurrences: _Occurrences,
    active_ranks: np.ndarray,
    bucket_starts: np.ndarray,
    before: np.ndarray,
) -> _RoundUpdates:
    """Compute the updates that extend each suffix in `active_ranks` one symbol to the left.

    By LF mapping, the k-th occurrence of a symbol in the BWT corresponds to the k-th suffix that
    starts with it. The LCP of two such adjacent suffixes is one plus that of their source suffixes.
    """
    indices = np.arange(len(occurrences.ranks))
    symbols, order = np.divmod(
        np.sort((occurrences.symbol.astype(np.int64) << 32) + indices), 2**32
    )
    rank_in_bucket = indices - np.searchsorted(symbols, symbols)
    ranks = bucket_starts[symbols] + rank_in_bucket
    is_active = np.zeros(len(order), bool)
    is_active[np.searchsorted(occurrences.ranks, active_ranks)] = True
    is_new = is_active[order]
    affected = np.flatnonzero((rank_in_bucket > 0) & (is_new | np.roll(is_new, 1)))
    lcp = np.zeros(len(order), np.int32)
    lcp[affected] = 1 + _range_minima(
        occurrences.least, order[affected - 1] + 1, order[affected] + 1
    )
    positions = occurrences.place[order[is_new]] - 1
    updated_indices = affected[~is_new[affected]]
    new_suffixes = Suffixes(positions, before[positions], lcp[is_new])
    return _RoundUpdates(
        ranks[is_new], new_suffixes, ranks[updated_indices], lcp[updated_indices]
    )


def _range_minima(
    values: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range, using two overlapping power-of-two spans."""
    minima = np.empty(len(starts), values.dtype)
    pending = np.arange(len(starts))
    width = 1
    while len(pending):
        minima[pending] = np.minimum(
            values[starts[pending]], values[ends[pending] - width]
        )
        values = np.minimum(values[:-width], values[width:])
        width = 2 * width
        pending = pending[ends[pending] - starts[pending] >= width]
    return minima


def _apply_updates(
    chunks: Iterable[Suffixes], updates: _RoundUpdates
) -> Iterator[Suffixes]:
    """Apply inserts and LCP updates to the previous round's suffixes, one chunk at a time."""
    insertion_points = updates.new_ranks - np.arange(len(updates.new_ranks))
    n_old = n_new = 0
    for chunk in chunks:
        first_rank = n_old + n_new
        n_old = n_old + len(chunk.place)
        insert_slice = slice(
            n_new, n_new := np.searchsorted(insertion_points, n_old, "right")
        )
        insert_indices = updates.new_ranks[insert_slice] - first_rank
        is_old = np.ones(n_old + n_new - first_rank, bool)
        is_old[insert_indices] = False
        merged = Suffixes(*np.empty((len(chunk), len(is_old)), np.int32))
        for column, old_values, new_values in zip(merged, chunk, updates.new):
            column[is_old], column[insert_indices] = (
                old_values,
                new_values[insert_slice],
            )
        update_slice = slice(
            *np.searchsorted(updates.mended_ranks, [first_rank, n_old + n_new])
        )
        merged.common[updates.mended_ranks[update_slice] - first_rank] = (
            updates.mended_common[update_slice]
        )
        yield merged
