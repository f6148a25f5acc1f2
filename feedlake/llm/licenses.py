"""Fuzzy matching of short license notices.

A phrase that occurs with at most k edits contains at least one of its k + 1 segments unchanged. An
Aho-Corasick automaton finds these seeds in a single pass, and fuzzy matching runs only on a small
window around each hit. ASCII case, punctuation and line breaks between words never count as edits.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from feedlake.llm.corpus import repartition_if_small, sanitize_text, with_struct_fields
from feedlake.llm.tasks import make_batch_udf
from feedlake.llm.words import SPLIT_AT_PUNCTUATION

_IS_SEPARATOR = np.frombuffer(SPLIT_AT_PUNCTUATION, np.uint8) == ord(" ")
_MATCH = pa.struct(
    dict.fromkeys(("label", "phrase"), pa.string())
    | dict.fromkeys(("edits", "word", "start", "end"), pa.int32())
)
_RESULT = pa.struct([("n_words", pa.int64()), ("notices", pa.list_(_MATCH))])


@dataclass(frozen=True)
class LicenseNotice:
    """A phrase to search for and the license label assigned to its matches.

    `keyword` must match exactly. This prevents false positives on short license names, where a
    single edit could produce a different name.
    """

    label: str
    phrase: str
    max_edits: int = 0
    keyword: str = ""


#: The names of the three most common software licenses.
BASE_NOTICES = (
    LicenseNotice("mit", "mit license", 2, keyword="mit"),
    LicenseNotice("apache", "apache license", 2),
    LicenseNotice("gpl", "general public license", 3),
)
NOTICES = (
    *BASE_NOTICES,
    LicenseNotice("mit", "permission is hereby granted free of charge", 5),
    LicenseNotice("mit", "spdx license identifier mit", 2, keyword="mit"),
    LicenseNotice("apache", "spdx license identifier apache", 2),
    LicenseNotice("gpl", "spdx license identifier gpl", 2, keyword="gpl"),
    LicenseNotice("gpl", "gnu gpl"),
    LicenseNotice("lgpl", "lesser general public license", 2),
    LicenseNotice("agpl", "affero general public license", 2),
    LicenseNotice("mpl", "mozilla public license", 3),
    LicenseNotice("epl", "eclipse public license", 3),
    LicenseNotice("bsd", "bsd license", 2, keyword="bsd"),
    LicenseNotice("bsd", "redistribution and use in source and binary forms", 5),
    LicenseNotice("isc", "isc license", 2, keyword="isc"),
    LicenseNotice("unlicense", "free and unencumbered software", 4),
    LicenseNotice("cc", "creative commons", 2),
    LicenseNotice("cc", "cc by"),
    LicenseNotice("cc-nc", "cc by nc"),
    LicenseNotice("cc-nc", "attribution noncommercial", 2),
    LicenseNotice("cc-sa", "cc by sa"),
    LicenseNotice("cc-sa", "attribution sharealike", 2),
    LicenseNotice("reserved", "all rights reserved", 2),
)


def find_notices(
    docs: DataFrame, notices: Sequence[LicenseNotice] = NOTICES
) -> DataFrame:
    """Add `n_words` and `notices`, an array of all phrase matches on word boundaries.

    Each match has `label`, `phrase`, the minimum number of `edits`, the index of its first `word`,
    and `start` and `end` offsets in code points. Matches are sorted by position. Matches of
    different phrases may overlap; overlapping matches of the same phrase are resolved by fewest
    edits, then leftmost position. Null or empty text yields zero words and an empty array.
    """
    notices = tuple(notices)
    for notice in notices:
        if len(_normalize_words(notice.phrase)) - 2 <= notice.max_edits:
            raise ValueError(
                f"{notice.phrase!r} is too short for {notice.max_edits} edits"
            )

    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(map(_get_scanner(notices).scan, texts.to_pylist()), _RESULT)

    scan_udf = make_batch_udf(docs.sparkSession, scan, _RESULT)
    return with_struct_fields(repartition_if_small(docs), scan_udf(sanitize_text()))


def _normalize_words(text: str) -> str:
    """Return the normalized words joined by single spaces, with a leading and trailing space."""
    codes = np.frombuffer(
        f" {text} ".encode().translate(SPLIT_AT_PUNCTUATION), np.uint8
    )
    in_word = codes != ord(" ")
    return " " + codes[1:][in_word[1:] | in_word[:-1]].tobytes().decode()


def _word_spans(text: str) -> np.ndarray:
    """Return the start and end offsets of each word, in code points."""
    code_points = np.frombuffer(f" {text} ".encode("utf-32-le"), "<u4")
    is_separator = _IS_SEPARATOR[np.minimum(code_points, 255)]
    return np.flatnonzero(is_separator[1:] != is_separator[:-1]).reshape(-1, 2)


class _PhraseMatcher:
    """Fuzzy matcher for one notice, with exact-match seeds and one regex per edit distance."""

    def __init__(self, notice: LicenseNotice):
        self.notice = notice
        self.text = _normalize_words(notice.phrase).strip(" ")
        self._keyword = _normalize_words(notice.keyword)
        self._patterns = [
            regex.compile(f"(?<= )(?:{regex.escape(self.text)}){{e<={edits}}}(?= )")
            for edits in range(notice.max_edits + 1)
        ]

    def seeds(self) -> Iterator[tuple[str, int]]:
        """Split the phrase into `max_edits + 1` seeds, each paired with its end offset."""
        n_seeds = self.notice.max_edits + 1
        offsets = [len(self.text) * i // n_seeds for i in range(n_seeds + 1)]
        return ((self.text[start:end], end) for start, end in zip(offsets, offsets[1:]))

    def verify(
        self, normalized: str, start: int, end: int
    ) -> Iterator[tuple[int, int, int]]:
        """Yield `(start, end, edits)` for disjoint matches in a window, preferring fewer edits."""
        unmatched = [(start, end)] if self._keyword in normalized[start:end] else []
        for edits, pattern in enumerate(self._patterns):
            gaps, unmatched = unmatched, []
            for left, right in gaps:
                window, prev_end = normalized[left:right], 0
                for match in pattern.finditer(window, overlapped=True):
                    if match.start() > prev_end and self._keyword in f" {match[0]} ":
                        yield left + match.start(), left + match.end(), edits
                        unmatched.append((left + prev_end, left + match.start()))
                        prev_end = match.end()
                unmatched.append((left + prev_end, right))


class _NoticeScanner:
    def __init__(self, notices: tuple[LicenseNotice, ...]):
        seed_index = defaultdict(list)
        for matcher in map(_PhraseMatcher, notices):
            for seed, end in matcher.seeds():
                seed_index[seed].append((matcher, end))
        self._seeds = ahocorasick.Automaton()
        for seed, entries in seed_index.items():
            self._seeds.add_word(seed, entries)
        self._seeds.make_automaton()

    def scan(self, text: str) -> tuple[int, list[tuple]]:
        normalized = _normalize_words(text)
        raw_matches = sorted(
            (*match, matcher.notice.label, matcher.notice.phrase)
            for matcher, start, end in self._windows(normalized)
            for match in matcher.verify(normalized, start, end)
        )
        spans = _word_spans(text) if raw_matches else None
        matches, word_idx, prev_start = [], -1, 0
        for start, end, edits, label, phrase in raw_matches:
            word_idx = word_idx + normalized.count(" ", prev_start, start)
            prev_start = start
            last_idx = word_idx + normalized.count(" ", start, end)
            matches.append(
                (label, phrase, edits, word_idx, spans[word_idx, 0], spans[last_idx, 1])
            )
        return normalized.count(" ") - 1, matches

    def _windows(self, normalized: str) -> Iterator[tuple[_PhraseMatcher, int, int]]:
        """Yield candidate windows around each phrase's seed hits, merging those that overlap."""
        starts_by_matcher = defaultdict(list)
        for last_idx, entries in (
            self._seeds.iter(normalized) if len(self._seeds) else ()
        ):
            for matcher, seed_end in entries:
                starts_by_matcher[matcher].append(last_idx + 1 - seed_end)
        for matcher, offsets in starts_by_matcher.items():
            margin = matcher.notice.max_edits + 1
            windows: list[list[int]] = []
            for offset in sorted(offsets):
                start, end = (
                    max(offset - margin, 0),
                    offset + len(matcher.text) + margin,
                )
                if windows and start <= windows[-1][1]:
                    windows[-1][1] = end
                else:
                    windows.append([start, end])
            yield from ((matcher, start, end) for start, end in windows)


@cache
def _get_scanner(notices: tuple[LicenseNotice, ...]) -> _NoticeScanner:
    return _NoticeScanner(notices)
