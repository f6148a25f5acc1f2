"""General-purpose column expressions."""

import secrets
from collections.abc import Mapping
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Temporary placeholder used inside strings. It is random to avoid collisions with input data.
SENTINEL = secrets.token_hex(12)

#: 2**14 registers: a standard error of 0.8 percent in at most 16 KB. Small sets are nearly exact.
_SKETCH_PRECISION = 14


def translate(value: Column, mapping: Mapping[Any, Any], default: Any = None) -> Column:
    """Return `mapping[value]`, or `default` if it is unmapped or null. Results may be columns."""
    case_expr = F.when(F.lit(False), None)
    for key, result in mapping.items():
        case_expr = case_expr.when(value == key, result)
    return case_expr.otherwise(default)


def distinct_sketch(column: str) -> Column:
    """Aggregate the non-null values into a mergeable HyperLogLog sketch."""
    # Hash the values first because the sketch ignores empty strings.
    return F.hll_sketch_agg(
        F.when(F.isnotnull(column), F.xxhash64(column)), _SKETCH_PRECISION
    )


def prefix_with_hash(*key_columns: Column | str) -> list[Column | str]:
    """Return the key columns prefixed with their hash, which leaves the grouping unchanged.

    Spark sorts on an eight-byte key prefix and falls back to comparing whole rows only on ties.
    Strings with a common prefix always tie, whereas their hashes rarely do.
    """
    return [F.xxhash64(*key_columns), *key_columns]


def evaluate_once(expr: Column) -> Column:
    """Force an expensive expression to be evaluated only once per row.

    The optimizer inlines a regular expression into every filter that references its column, but
    it does not push those filters through a generator.
    """
    return F.explode(F.array(expr))
