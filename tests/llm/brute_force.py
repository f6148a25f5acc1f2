"""Brute-force reference implementations of the corpus operators in plain Python."""

import re
import string
from collections import Counter, defaultdict
from collections.abc import Sequence
from itertools import combinations

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def words_between_punctuation(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(_LOWER_CASE)
    )


def sliding_windows(items: Sequence, width: int) -> list:
    return [items[start : start + width] for start in range(len(items) - width + 1)]


def shingles(text: str | None, width: int) -> set[tuple]:
    words = tuple(split_on_whitespace((text or "").translate(_LOWER_CASE)))
    return set(sliding_windows(words, min(width, len(words)))) if words else set()


def connected_components(
    texts: dict[int, str | None], width: int, threshold_pct: int = 80
) -> dict[int, int]:
    """Map each document to its component's minimum ID, comparing all pairs that share a shingle."""
    shingles_by_doc = {
        doc_id: shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    inverted_index = defaultdict(list)
    for doc_id, doc_shingles in shingles_by_doc.items():
        for shingle in doc_shingles:
            inverted_index[shingle].append(doc_id)
    overlaps = Counter(
        pair for ids in inverted_index.values() for pair in combinations(ids, 2)
    )
    components = {doc_id: {doc_id} for doc_id in shingles_by_doc}
    for (a, b), overlap in overlaps.items():
        union_size = len(shingles_by_doc[a]) + len(shingles_by_doc[b]) - overlap
        if 100 * overlap >= threshold_pct * union_size and b not in components[a]:
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return {doc_id: min(component) for doc_id, component in components.items()}


def repeated_spans(
    texts: Sequence[str | None], width: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal byte spans covered by windows that repeat anywhere in the corpus."""
    encoded_texts = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(window)
        for data in encoded_texts
        for window in sliding_windows(data, width)
    )
    result = []
    for data in encoded_texts:
        spans: list[tuple[int, int]] = []
        for start, window in enumerate(sliding_windows(data, width)):
            if counts[hash(window)] > 1:
                span_start = (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start
                )
                spans.append((span_start, start + width))
        result.append(spans)
    return result


def shared_passages(
    texts: Sequence[str | None], width: int
) -> list[list[tuple[int, int]]]:
    """Return each text's maximal word spans covered by n-grams that also occur in another text."""
    tokenized = (
        tuple(split_on_whitespace((text or "").translate(_LOWER_CASE)))
        for text in texts
    )
    hashes_by_doc = [
        list(map(hash, sliding_windows(words, width))) for words in tokenized
    ]
    doc_frequency = Counter(
        ngram_hash for doc_hashes in hashes_by_doc for ngram_hash in set(doc_hashes)
    )
    result = []
    for doc_hashes in hashes_by_doc:
        spans: list[tuple[int, int]] = []
        for start, ngram_hash in enumerate(doc_hashes):
            if doc_frequency[ngram_hash] > 1:
                span_start = (
                    spans.pop()[0] if spans and start <= spans[-1][1] else start
                )
                spans.append((span_start, start + width))
        result.append(spans)
    return result


def without_spans(text: str | None, spans: list[tuple[int, int]]) -> bytes:
    data = bytearray((text or "").encode())
    for start, end in reversed(spans):
        del data[start:end]
    return bytes(data)


def find_basic_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """Return (kind, start, end) for each secret assignment, access key and long hex string."""
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = (
        ("assign", "(?ai)" + assignment_pattern, 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    )
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def quality_counts(text: str | None) -> dict[str, int]:
    words = tuple(split_on_whitespace(text))
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(sliding_windows(words, 8))
    repeat_starts = [
        start
        for start, window in enumerate(sliding_windows(words, 8))
        if counts[window] > 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall("[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {start + offset for start in repeat_starts for offset in range(8)}
        ),
    }


def edit_distance(left: Sequence, right: Sequence, substitution: int = 1) -> int:
    row = list(range(len(right) + 1))
    for i, left_item in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_item in enumerate(right):
            row.append(
                min(
                    prev_row[j] + substitution * (left_item != right_item),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def lcs_length(left: Sequence, right: Sequence) -> int:
    return (len(left) + len(right) - edit_distance(left, right, substitution=2)) // 2
