"""Helpers for building small synthetic corpora."""

import random
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import collect_dicts, create_df

#: Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka ki ko ta ti to na ni no ma mi mo ra ri ro".split(),
    "bb": "sch ung ber ein lich ver heit ü ö en ge".split(),
    "cc": "да но ви ска ро ми ле ов ть при".split(),
}

#: Edge cases that have caused text processing bugs before.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\x00 a\x00b \xa0 \u2028 İ ẞ \u212a \U0001f600 e\u0301 \ufeff 塔",
    "1234 5678 !!!",
    "x" * 3000,
]


def generate_text(seed: object, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(f"{seed}")
    syllable_counts = (rng.randint(2, 4) for _ in range(n_words))
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=count)) for count in syllable_counts
    )


def replace_words(
    text: str, positions: range | list[int], prefix: str = "other"
) -> str:
    """Return the text with the words at the given positions replaced by placeholders."""
    words = text.split(" ")
    for position in positions:
        words[position] = f"{prefix}{position}"
    return " ".join(words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's list index as its `doc_id`."""
    return create_df(spark, "doc_id bigint, text string", list(enumerate(texts)))


def collect_sorted_by_id(df: DataFrame, column: str | None = None) -> list:
    """Collect the rows, or a single column's values, sorted by `doc_id`."""
    rows = sorted(collect_dicts(df), key=lambda row: row["doc_id"])
    return [row[column] for row in rows] if column else rows


def save(folder: Path, **tables: DataFrame) -> str:
    folder.mkdir(exist_ok=True)
    for name, df in tables.items():
        pq.write_table(df.toArrow(), folder / f"{name}.parquet")
    return str(folder)
