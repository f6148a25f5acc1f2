"""Vectorized word tokenization and hashing, without allocating a Python object per word."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlake.llm.tasks import expand_groups, flatten_bytes, counts_to_offsets

_SPACE = ord(" ")
_LOWER_CASE = bytes(range(256)).lower()

#: Byte translation tables that lowercase A-Z and map word delimiters to spaces.
SPLIT_AT_WHITESPACE = bytes(_SPACE if 9 <= code <= 13 else code for code in _LOWER_CASE)
SPLIT_AT_PUNCTUATION = bytes(
    code if code > 127 or chr(code).isalnum() else _SPACE for code in _LOWER_CASE
)

#: Odd multiplier for polynomial hashes: 2**64 divided by the golden ratio.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_PREFIX_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
#: No-break space, Latin-1 and general punctuation such as typographic quotes, CJK stops.
_UNICODE_PUNCTUATION = r"[\xA0¡«»¿\x{2000}-\x{206F}\x{3000}-\x{3002}]"


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective bit mixer for 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


class Words:
    """Flattened words of a batch of texts. Text `i` spans `offsets[i]` to `offsets[i + 1]`."""

    def __init__(self, texts: pa.Array, translation_table: bytes):
        empty, space = (pa.scalar(value, texts.type) for value in ("", " "))
        data, byte_offsets = flatten_bytes(
            pc.binary_join_element_wise(empty, texts, space)
        )
        normalized = data.tobytes().translate(translation_table) + b" " * 8
        is_word_byte = np.frombuffer(normalized, np.uint8) != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._eight_bytes_from = np.ndarray(
            len(normalized) - 7, "<u8", normalized, strides=(1,)
        )
        self._starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - self._starts
        self.offsets = np.searchsorted(self._starts, byte_offsets)

    @classmethod
    def plain(cls, texts: pa.Array) -> "Words":
        """Tokenize into lowercase words without punctuation, in any script with word delimiters."""
        normalized = pc.replace_substring_regex(
            pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
        )
        return cls(normalized, SPLIT_AT_PUNCTUATION)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, stem_bytes: int | None = None) -> np.ndarray:
        """Return a 64-bit hash of each word, or of its first `stem_bytes` bytes if given."""
        lengths = np.minimum(self.lengths, stem_bytes) if stem_bytes else self.lengths
        hashes = self._hash_blocks(self._starts, lengths)
        if len(long_word_idx := np.flatnonzero(lengths > 8)):
            n_blocks = (lengths[long_word_idx] - 1) // 8
            word_idx, block_idx = expand_groups(n_blocks)
            word_idx = long_word_idx[word_idx]
            byte_offsets = 8 * (block_idx + 1)
            block_hashes = self._hash_blocks(
                self._starts[word_idx] + byte_offsets, lengths[word_idx] - byte_offsets
            )
            hashes[long_word_idx] += np.add.reduceat(
                block_hashes, counts_to_offsets(n_blocks)[:-1]
            )
        return hashes

    def _hash_blocks(
        self, starts: np.ndarray, remaining_bytes: np.ndarray
    ) -> np.ndarray:
        blocks = (
            self._eight_bytes_from[starts]
            & _PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
        )
        return splitmix64(blocks + remaining_bytes.astype(np.uint64) * MULTIPLIER)
