"""Find candidate positions where a text shares a long enough word subsequence with a pattern.

A window that contains `needed` words of a pattern in order still contains `needed - n` after any
`n` pattern words are assumed to match. Assuming this for the most frequent words avoids most
lookups without causing false negatives. The remaining words are looked up in an inverted index.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from itertools import pairwise

import numpy as np

from feedlake.llm import tasks

#: In-order words still required after skipping frequent ones; enough to make chance matches rare.
_WORDS_TO_FIND = 6
_HITS_PER_STEP = 2**16


class WordOrderIndex:
    """Inverted index for subsequence matching against patterns of terms.

    A pattern matches if `needed` of its terms occur in order in a window of twice its length.
    `weights` is lower for more frequent terms. It affects performance but not recall.
    """

    def __init__(
        self, patterns: Sequence[np.ndarray], needed: Sequence[int], weights: np.ndarray
    ):
        masks, min_matches = defaultdict(int), []
        for pattern_id, (terms, n_required) in enumerate(zip(patterns, needed)):
            term_weights = weights[terms]
            min_weight = np.sort(term_weights)[
                max(n_required - _WORDS_TO_FIND, 0) :
            ].min(initial=np.inf)
            indexed_positions = np.flatnonzero(term_weights >= min_weight)
            min_matches.append(
                max(n_required - (len(terms) - len(indexed_positions)), 1)
            )
            for position, term in zip(
                indexed_positions.tolist(), terms[indexed_positions].tolist()
            ):
                masks[term, pattern_id] |= 1 << position
        postings = sorted(masks)
        lengths = np.array(list(map(len, patterns)))
        terms, pattern_ids = np.array(postings).T
        self._least = np.array(min_matches)
        self._reach = 2 * lengths
        self._starts = tasks.counts_to_offsets(
            np.bincount(terms, minlength=len(weights))
        ).astype(np.int32)
        self._patterns = pattern_ids.astype(np.min_scalar_type(len(patterns)))
        mask_dtype = np.uint64 if lengths.max() <= 64 else object
        self._masks = np.array([masks[posting] for posting in postings], mask_dtype)

    def search(self, terms: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield batches of candidate positions in `terms` and their pattern IDs.

        Every match includes a word at one of these positions.
        """
        posting_starts = self._starts[terms]
        counts = self._starts[terms + 1] - posting_starts
        batch_starts = tasks.run_starts(np.cumsum(counts) // _HITS_PER_STEP)
        for start, stop in pairwise([*batch_starts, len(terms)]):
            positions, offsets = tasks.expand_groups(
                counts[start : stop + self._reach.max()]
            )
            positions, pattern_ids = self._openings(
                positions, posting_starts[start:][positions] + offsets
            )
            in_batch = positions < stop - start
            yield start + positions[in_batch], pattern_ids[in_batch]

    def _openings(
        self, positions: np.ndarray, postings: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and pattern IDs of hits that start a window with enough ordered terms.

        `positions` holds the position of each hit in `postings` and must be sorted ascending.
        """
        pattern_ids = self._patterns[postings]
        order = np.argsort(pattern_ids, kind="stable")
        pattern_ids = pattern_ids[order].astype(np.int64)
        keys = np.append((pattern_ids << 32) + positions[order], np.iinfo(np.int64).max)
        last_required_keys = keys.take(
            np.arange(len(order)) + self._least[pattern_ids] - 1, mode="clip"
        )
        starts = np.flatnonzero(
            last_required_keys - keys[:-1] < self._reach[pattern_ids]
        )
        pattern_ids = pattern_ids[starts]
        masks = self._masks[postings[order]]
        n_hits = np.searchsorted(keys, keys[starts] + self._reach[pattern_ids]) - starts

        # Bit-parallel longest common subsequence (LCS), vectorized across all windows.
        unmatched = ~np.zeros(len(starts), masks.dtype)
        active = np.arange(len(starts))
        for step in range(n_hits.max(initial=0)):
            active = active[n_hits[active] > step]
            previous = unmatched[active]
            matched = previous & masks[starts[active] + step]
            unmatched[active] = (previous + matched) | (previous - matched)
        is_candidate = np.bitwise_count(~unmatched) >= self._least[pattern_ids]
        return positions[order[starts[is_candidate]]], pattern_ids[is_candidate]
