"""Inject synthetic data quality issues into the sample tables: nulls and duplicate IDs."""

import random

import pyarrow as pa

from tests.support import sample_table

NULLABLE_COLUMNS = {
    "api_responses": ("request", "status", "body"),
    "topic_messages": ("message",),
    "arxiv_papers": ("title", "abstract", "authors", "category"),
    "github_events": ("event_type", "repository", "login", "payload"),
    "news_articles": ("title", "content", "source", "lang"),
    "dns_messages": ("client", "domain", "record_type", "answers"),
    "repos": ("lang", "stars", "watched"),
    "domain_ratings": ("category", "score"),
    "ip_ranges": ("country",),
    "lexicon": ("weight", "category", "is_stop"),
}
RECORD_ID_COLUMNS = {
    "arxiv_papers": "id",
    "github_events": "event_id",
    "news_articles": "article_id",
    "dns_messages": "query_id",
}
CORRUPTION_RATE = 0.04


def make_dirty_table(scale: str, name: str) -> pa.Table:
    table = sample_table(scale, name)
    rng = random.Random(name)
    rows = table.to_pylist()
    for row in rows:
        row.update(
            {
                column: None
                for column in NULLABLE_COLUMNS.get(name, ())
                if rng.random() < CORRUPTION_RATE
            }
        )
        if name in RECORD_ID_COLUMNS and rng.random() < CORRUPTION_RATE:
            row[RECORD_ID_COLUMNS[name]] = rng.choice(rows)[RECORD_ID_COLUMNS[name]]
    return pa.Table.from_pylist(rows, table.schema)


def split_with_late_arrivals(table: pa.Table, n_batches: int) -> list[pa.Table]:
    """Split rows into ordered batches, delaying about a third by a random number of batches (possibly zero)."""
    rng = random.Random(n_batches)
    batches: list[list[dict]] = [[] for _ in range(n_batches)]
    for row_index, row in enumerate(table.to_pylist()):
        batch_index = row_index * n_batches // len(table)
        batches[
            (
                rng.randrange(batch_index, n_batches)
                if rng.random() < 1 / 3
                else batch_index
            )
        ].append(row)
    if "seq" in table.column_names:
        for seq, row in enumerate(row for batch in batches for row in batch):
            row["seq"] = seq
    return [pa.Table.from_pylist(batch, table.schema) for batch in batches]
