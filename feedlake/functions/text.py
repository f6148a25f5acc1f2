"""Tokenization, stemming, HTML cleaning, author name normalization and citation extraction."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedlake.functions.columns import SENTINEL

_WORD = r"[\p{L}\p{N}]+"
_WHITE_SPACE = r"[ \t\r\n]+"
# Each match is anchored to the end of the previous one, so matching stops at the first unclosed tag.
_UP_TO_TAG = r"\G((?:[^<]++|<(?![A-Za-z/!]))*+)<[^>]*+>"
_NON_CONTENT_HTML = r"(?is)<!--.*?-->|<(script|style)(?=[\s/>])[^>]*+>.*?</\1\s*>"
#: Maps each non-content opening token (after `<`) to a pattern for the last position it can close.
_CLOSING_PATTERNS = {
    "!--": "-->",
    "script": r">(?=[^>]*</script\s*+>)",
    "style": r">(?=[^>]*</style\s*+>)",
}
_CITATION = r"(?i)(?:arxiv:|/abs/)(\d{4}\.\d+)"

# HTML entities to decode. The ampersand comes last to avoid double decoding.
_ENTITIES = {
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&nbsp;": " ",
    "&amp;": "&",
}


def words(text: Column | str) -> Column:
    """Split text into alphanumeric tokens, preserving order and case."""
    return F.regexp_extract_all(text, F.lit(_WORD), 0)


def word_count(text: Column | str) -> Column:
    """Count whitespace-separated tokens. Return 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\r\n]+")), F.lit(0))


def stem(word: Column) -> Column:
    """Strip the English plural suffix from a lowercase word longer than three characters.

    The rules follow the S stemmer in Harman, "How effective is suffixing?" (1991).
    """
    length = F.length(word)
    is_singular = (
        ~word.endswith("s") | word.endswith("ss") | word.endswith("us") | (length <= 3)
    )
    return (
        F.when(is_singular, word)
        .when(word.endswith("ies"), F.concat(F.left(word, length - 3), F.lit("y")))
        .otherwise(F.left(word, length - 1))
    )


def null_if_empty(text: Column) -> Column:
    return F.when(text != "", text)


def normalize_whitespace(text: Column | str) -> Column:
    """Collapse consecutive whitespace into a single space and trim both ends."""
    return F.trim(F.regexp_replace(text, _WHITE_SPACE, " "))


def strip_tags(html: Column | str) -> Column:
    """Replace each tag with a space. A literal `<`, as in `a < b`, is preserved."""
    return F.regexp_replace(html, _UP_TO_TAG, "$1 ")


def _strip_non_content(html: Column | str) -> Column:
    """Replace each comment, script and style with a space, in linear time.

    Every unclosed opening token would make the regex scan to the end of the text. To avoid
    quadratic time, these tokens are temporarily masked with a sentinel.
    """
    for opening_token, closing_pattern in _CLOSING_PATTERNS.items():
        unclosed_pattern = (
            rf"(?is)\G((?:\A.*{closing_pattern})?+.*?<)(?={opening_token})"
        )
        html = F.regexp_replace(html, unclosed_pattern, f"$1#{SENTINEL}")
    return F.replace(
        F.regexp_replace(html, _NON_CONTENT_HTML, " "), F.lit(f"#{SENTINEL}"), F.lit("")
    )


def clean_html(html: Column | str) -> Column:
    """Extract plain text from an HTML fragment.

    Comments, scripts and styles are removed first because they may contain tag-like text.
    """
    text = strip_tags(_strip_non_content(html))
    for entity, character in _ENTITIES.items():
        text = F.replace(text, F.lit(entity), F.lit(character))
    return normalize_whitespace(text)


def person_name(name: Column) -> Column:
    """Normalize whitespace in a name and convert `Last, First` to `First Last`."""
    return F.trim(
        F.regexp_replace(
            normalize_whitespace(name), r"\A([^,]*?) ?, ?([^,]*)\z", "$2 $1"
        )
    )


def normalize_person_names(names: Column | str) -> Column:
    """Apply `person_name` to an array, dropping empty and duplicate names and preserving order."""
    return F.array_distinct(
        F.filter(F.transform(names, person_name), lambda name: name != "")
    )


def cited_papers(text: Column | str) -> Column:
    """Extract the distinct paper ids cited as `arXiv:ID` or through an `/abs/ID` link."""
    return F.array_distinct(F.regexp_extract_all(text, F.lit(_CITATION), 1))
