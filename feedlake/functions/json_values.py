"""Typed access to schemaless JSON stored as Spark variants.

A variant distinguishes a missing key (SQL null) from an explicit JSON null, and a number from a
numeric string. Validation needs both distinctions, which a declared struct schema would lose.
"""

from collections.abc import Iterable
from functools import partial, reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlake.functions.columns import SENTINEL, evaluate_once

_STRING = r'"(?:[^"\\]++|\\.)*+"'
#: Numbers that a variant would alter: with an exponent, over 38 digits, or a fraction ending in 0.
_LOSSY_NUMBER = r"(?=-?(?:[\d.]++[eE]|[\d.]{39}|\d++\.\d*0(?!\d)))"
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?+(?:[eE][+-]?\d++)?+"
#: Spark's parser fails at 1000 levels of nesting. Leave headroom for wrapping the value.
_MAX_DEPTH = 990

# Maps the first four letters of a parsed value's Spark type to its JSON type name.
_JSON_TYPES = {
    "OBJE": "object",
    "ARRA": "array",
    "STRI": "string",
    "BOOL": "boolean",
    "VOID": "null",
    "BIGI": "number",
    "DECI": "number",
    "DOUB": "number",
}


def with_json(df: DataFrame, output_column: str, text: Column | str) -> DataFrame:
    """Parse `text` into `output_column`, or null unless it is exactly one well-formed JSON value.

    Duplicate object keys resolve to their last value. Spark supports this only through a session
    config read at execution time, so it is enabled here unless the session has already set it.
    """
    conf = df.sparkSession.conf
    conf_key = "spark.sql.variant.allowDuplicateKeys"
    if conf.get(conf_key, None) is None:
        conf.set(conf_key, "true")
    return df.withColumn(
        output_column, evaluate_once(_wrap_with_sentinel(text))
    ).withColumn(output_column, evaluate_once(_unwrap_if_complete(output_column)))


def _wrap_with_sentinel(text: Column | str) -> Column:
    """Parse `[text, sentinel]` to detect trailing content, which Spark would otherwise ignore."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{SENTINEL}"]')))


def _unwrap_if_complete(wrapped: Column | str) -> Column:
    is_complete = F.try_variant_get(wrapped, "$[1]", "string") == SENTINEL
    return F.when(is_complete, F.try_variant_get(wrapped, "$[0]", "variant"))


def protect_numbers(text: Column) -> Column:
    """Escape numbers that parsing would alter as sentinel-prefixed strings.

    Return null if `text` has no such numbers. `json_text` restores the original literals.
    """
    lossy_start_pattern = rf"(?<![\w.+-]){_LOSSY_NUMBER}"
    next_lossy_pattern = (
        rf'(?s)\G((?:{_STRING}|(?!{lossy_start_pattern})[^"])*+)({_NUMBER})(?!\s*:)'
    )
    protected_text = F.regexp_replace(text, next_lossy_pattern, f'$1"{SENTINEL}$2"')
    return F.when(text.rlike(rf"[:,\[]\s*+{_LOSSY_NUMBER}"), protected_text)


def json_text(value: Column) -> Column:
    """Serialize a value to compact JSON with sorted keys, restoring protected numbers."""
    return F.regexp_replace(F.to_json(value), f'"{SENTINEL}([^"]*)"', "$1")


def truncate_deep_nesting(text: Column) -> Column:
    """Replace containers nested too deeply to parse with `null`. Return null if there are none."""

    def track_depth(state: Column, segment: Column) -> Column:
        opens_container = segment.endswith("[") | segment.endswith("{")
        depth = state["depth"] + F.when(opens_container, 1).otherwise(-1)
        offset = state["at"] + F.length(segment)
        crosses_limit = F.greatest(depth, state["depth"]) == _MAX_DEPTH
        cut_offsets = F.when(
            crosses_limit, F.array_append(state["cuts"], offset)
        ).otherwise(state["cuts"])
        return F.struct(
            depth.alias("depth"), offset.alias("at"), cut_offsets.alias("cuts")
        )

    def build_truncated_text(state: Column) -> Column:
        cut_offsets = F.array_append(state["cuts"], F.length(text) + 1)
        start_indices = F.sequence(F.lit(0), F.size(cut_offsets) - 2, F.lit(2))
        retained_segments = F.transform(
            start_indices,
            lambda i: text.substr(
                cut_offsets[i] + 1, cut_offsets[i + 1] - cut_offsets[i] - 1
            ),
        )
        return F.when(F.size(cut_offsets) > 2, F.array_join(retained_segments, "null"))

    segment_pattern = F.lit(rf'(?s)\G(?:{_STRING}|[^"\[\]{{}}]++)*+[\[\]{{}}]')
    initial_state = F.expr("struct(0 AS depth, 0 AS at, array(0) AS cuts)")
    truncated_text = F.aggregate(
        F.regexp_extract_all(text, segment_pattern, 0),
        initial_state,
        track_depth,
        build_truncated_text,
    )
    has_enough_brackets = F.regexp_count(text, F.lit(r"[\[{]")) >= _MAX_DEPTH
    return F.when(
        (F.octet_length(text) >= 2 * _MAX_DEPTH) & has_enough_brackets, truncated_text
    )


def is_too_deep(text: Column) -> Column:
    """Check whether `text` is nested too deeply to parse but is well-formed JSON once truncated."""
    return _unwrap_if_complete(
        _wrap_with_sentinel(truncate_deep_nesting(text))
    ).isNotNull()


def with_shallow_json(df: DataFrame, output_column: str, text: Column) -> DataFrame:
    """Parse like `with_json` for shallow field access, replacing overly deep values with null."""
    return with_json(df, output_column, F.coalesce(truncate_deep_nesting(text), text))


def get_value_at(document: Column | str, path: str) -> Column:
    """Return the variant at a path like `repo.name` or `commits[0].sha`, or SQL null if missing."""
    return F.try_variant_get(document, f"$.{path}", "variant")


def text_at(document: Column | str, path: str) -> Column:
    """Return the value at `path` as a string. Numbers are cast and JSON null becomes SQL null."""
    return F.try_variant_get(document, f"$.{path}", "string")


def get_array_at(
    document: Column | str, path: str, element_type: str = "variant"
) -> Column:
    """Return the array at `path`, or null if the value is not an array."""
    return F.try_variant_get(document, f"$.{path}", f"array<{element_type}>")


def has_keys(document: Column | str, paths: Iterable[str]) -> Column:
    return reduce(and_, (get_value_at(document, path).isNotNull() for path in paths))


def is_object(value: Column | str) -> Column:
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def json_type(value: Column) -> Column:
    """Return the JSON type name: `object`, `array`, `string`, `boolean`, `null` or `number`."""
    type_names = F.create_map(
        *(F.lit(part) for pair in _JSON_TYPES.items() for part in pair)
    )
    return F.try_element_at(type_names, F.substring(F.schema_of_variant(value), 1, 4))


def as_text(value: Column) -> Column:
    return value.try_cast("string")


def as_boolean(value: Column) -> Column:
    """Extract a JSON boolean. Return null for anything else, including `"true"` and `1`."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_strict_integer(value: Column) -> Column:
    """Extract a JSON integer that fits in 64 bits. Return null for anything else."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_integer(value: Column) -> Column:
    """Cast a JSON integer or a string of digits to bigint. Return null for anything else."""
    is_digit_string = (F.schema_of_variant(value) == "STRING") & as_text(value).rlike(
        r"\A\d+\z"
    )
    return F.when(is_digit_string, as_text(value).try_cast("bigint")).otherwise(
        as_strict_integer(value)
    )


def as_number(value: Column) -> Column:
    """Cast any JSON number to double. Return null for anything else."""
    return F.when(json_type(value) == "number", value.try_cast("double"))


def get_member_json(
    document: Column | str, protected_document: Column | str, key: str
) -> Column:
    """Serialize a member to JSON, preferring `protected_document`. JSON null becomes SQL null."""
    return F.nullif(
        json_text(get_value_at(F.coalesce(protected_document, document), key)),
        F.lit("null"),
    )


def with_flat_json(df: DataFrame, output_column: str, text: Column) -> DataFrame:
    """Parse `text` for `get_keywords_at`, flattening nested arrays."""
    df = with_shallow_json(df, output_column, F.coalesce(protect_numbers(text), text))
    null_filled_json = F.regexp_replace(
        F.to_json(output_column),
        rf'\G((?:{_STRING}|[^"\[]|\[(?!\]))*+)\[\]',
        "$1[null]",
    )
    inner_bracket_pattern = rf"({_STRING})|(?<=[\[,])\[|\](?=\]|,(?!{_STRING}:))"
    flattened = F.try_parse_json(
        F.regexp_replace(null_filled_json, inner_bracket_pattern, "$1")
    )
    may_have_nested_arrays = text.rlike(r"[\[,]\s*\[")
    return df.withColumn(
        output_column,
        evaluate_once(
            F.when(may_have_nested_arrays, flattened).otherwise(F.col(output_column))
        ),
    )


def get_keywords_at(document: Column | str, keys: Iterable[str]) -> Column:
    """Return the distinct string, integer and boolean values under nested `keys`, as strings.

    Arrays along the path or at the leaf are expanded into their elements.
    """

    def get_member_values(key: str, value: Column) -> Column:
        member = F.try_element_at(value.try_cast("map<string, variant>"), F.lit(key))
        return F.coalesce(member.try_cast("array<variant>"), F.array(member))

    def to_keyword(value: Column) -> Column:
        is_keyword_type = F.schema_of_variant(value).rlike(
            r"^(STRING|BOOLEAN|BIGINT|DECIMAL\(\d+,0)"
        )
        text = F.regexp_replace(as_text(value), rf"^{SENTINEL}(-?\d+)$", "$1")
        return F.when(is_keyword_type & ~text.startswith(SENTINEL), text)

    values = F.array(document)
    for key in keys:
        values = F.flatten(F.transform(values, partial(get_member_values, key)))
    return F.array_distinct(F.array_compact(F.transform(values, to_keyword)))
