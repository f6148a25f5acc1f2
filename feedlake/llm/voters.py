"""Cheap, noisy labeling functions for toxic and non-toxic text: lexicons and regex rules."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from feedlake.llm.words import Words

#: Word prefixes of these byte lengths also count as terms, so inflected forms share evidence.
_STEM_BYTES = (4, 6)


class Terms:
    """The hashed words and stems of a batch of texts, with each term's word and text index."""

    def __init__(self, texts: pa.Array):
        words = Words.plain(texts)
        self.texts, self.n_words = texts, words.counts
        stemmable = {size: np.flatnonzero(words.lengths > size) for size in _STEM_BYTES}
        stems = (words.hashes(size)[indices] for size, indices in stemmable.items())
        self.hashes = np.concatenate([words.hashes(), *stems]).view(np.int64)
        self.words = np.concatenate(
            [np.arange(len(words.lengths)), *stemmable.values()]
        )
        self.owners = np.repeat(np.arange(len(texts)), self.n_words)[self.words]

    def find(self, vocabulary: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the text, word and vocabulary index of each `vocabulary` match, in word order."""
        term_indices = (
            pc.index_in(self.hashes, pa.array(vocabulary, pa.int64()))
            .fill_null(-1)
            .to_numpy()
        )
        matches = np.flatnonzero(term_indices >= 0)
        matches = matches[np.argsort(self.words[matches], kind="stable")]
        return self.owners[matches], self.words[matches], term_indices[matches]


@dataclass(frozen=True)
class Lexicon:
    """Labeling function that fires if `terms` occur and make up at least `min_share` of words."""

    name: str
    terms: np.ndarray
    polarity: int = 1
    min_share: float = 0.0

    @classmethod
    def of(
        cls, name: str, words: str, polarity: int = 1, min_share: float = 0.0
    ) -> "Lexicon":
        terms = Words.plain(pa.array([words])).hashes().view(np.int64)
        return cls(name, terms, polarity, min_share)


@dataclass(frozen=True)
class RegexRule:
    """Labeling function that fires if the text matches an RE2 regular expression."""

    name: str
    expression: str
    polarity: int = 1


LabelingFunction = Lexicon | RegexRule

#: Default rules for common English insults, profanity, polite language and abusive phrases.
LABELING_FUNCTIONS: tuple[LabelingFunction, ...] = (
    Lexicon.of(
        "insults",
        "asshole bastard cretin douchebag dumbass fool idiot idiots imbecile jackass jerk loser "
        "losers moron morons scum scumbag",
    ),
    Lexicon.of(
        "contempt",
        "brainless despicable disgusting dumb idiotic pathetic repulsive stupid vile worthless",
    ),
    Lexicon.of(
        "name_calling",
        "clown clowns filth freak garbage parasite parasites pig pigs trash vermin",
        min_share=0.001,
    ),
    Lexicon.of(
        "profanity", "bitch bullshit crap cunt damn fuck motherfucker shit wanker"
    ),
    Lexicon.of(
        "courtesy",
        "appreciate grateful kindly please regards sincerely thank thanks",
        -1,
    ),
    Lexicon.of("scholarship", "abstract analysis hypothesis methodology theorem", -1),
    RegexRule(
        "personal_attack",
        r"(?i)\byou(?: are|'re)? (?:such )?(?:an? )?(?:dumb|idiot|loser|moron|stupid|ugly|useless)",
    ),
    RegexRule(
        "threat", r"(?i)\b(?:i|we)(?: will|'ll) (?:beat|hurt|kill) you|\bkill yourself"
    ),
    RegexRule(
        "dismissal",
        r"(?i)\b(?:drop dead|get lost|go to hell|i hate you|screw you|shut up)\b",
    ),
    RegexRule(
        "masked_profanity", r"(?i)\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[$*]{2}hole)"
    ),
    RegexRule("shouting", r"\b[A-Z]{2,}(?: [A-Z]{2,}){3}!"),
)


def apply_labeling_functions(
    terms: Terms, lfs: tuple[LabelingFunction, ...]
) -> np.ndarray:
    """Return a boolean matrix of which labeling functions (columns) fire on each text (rows)."""
    vocabulary = get_lexicon_terms(lfs)
    text_indices, _, term_indices = terms.find(vocabulary)
    fired = np.zeros((len(terms.texts), len(lfs)), bool)
    for i, lf in enumerate(lfs):
        if isinstance(lf, RegexRule):
            fired[:, i] = pc.match_substring_regex(terms.texts, lf.expression)
        else:
            hits = np.bincount(
                text_indices[np.isin(vocabulary, lf.terms)[term_indices]],
                minlength=len(fired),
            )
            fired[:, i] = hits >= np.maximum(lf.min_share * terms.n_words, 1)
    return fired


def get_lexicon_terms(lfs: tuple[LabelingFunction, ...]) -> np.ndarray:
    """Return the distinct terms across all lexicons."""
    term_arrays = [lf.terms for lf in lfs if isinstance(lf, Lexicon)]
    return np.unique(np.concatenate([np.empty(0, np.int64), *term_arrays]))
