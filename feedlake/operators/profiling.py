"""Profile schemaless JSON: which fields occur, their types and when they were first seen."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlake.functions import json_values as J
from feedlake.operators.joins import with_group_totals
from feedlake.operators.json_nodes import with_nodes


def profile_json_fields(
    df: DataFrame, json_column: str, group_column: str, time_column: str
) -> DataFrame:
    """Count objects per group, top-level `field` and `json_type`, with first and last seen times.

    `share` is a fraction of the group's objects. Values that are not JSON objects are ignored.
    """
    field_map = F.col("document").try_cast("map<string, variant>")
    counts = (
        J.with_json(
            df.select(group_column, time_column, json_column), "document", json_column
        )
        .filter(J.is_object("document"))
        .select(
            group_column,
            time_column,
            F.posexplode_outer(field_map).alias("place", "field", "value"),
        )
        .groupBy(group_column, "field", J.json_type(F.col("value")).alias("json_type"))
        .agg(
            F.count("*").alias("n_messages"),
            # Count each object once: on its first field, or on a null field if it is empty.
            F.count_if(F.coalesce("place", F.lit(0)) == 0).alias("n_opened"),
            F.min(time_column).alias("first_seen"),
            F.max(time_column).alias("last_seen"),
        )
    )
    return (
        with_group_totals(counts, [group_column], n_objects=F.sum("n_opened"))
        .filter(F.col("field").isNotNull())
        .withColumn("share", F.col("n_messages") / F.col("n_objects"))
        .select(
            group_column,
            "field",
            "json_type",
            "n_messages",
            "share",
            "first_seen",
            "last_seen",
        )
    )


def profile_json_paths(
    df: DataFrame, json_column: str, group_column: str, time_column: str
) -> DataFrame:
    """Count documents per group, `path` (at any depth) and `json_type`, with the first seen time.

    `conflict` flags paths with multiple non-null types, which a fixed schema cannot represent.
    Documents nested deeper than Spark can parse are also counted under the type `too_deep`.
    """
    typed_paths = F.array_distinct(
        F.expr("transform(nodes, n -> concat(n.json_type, ' ', n.path))")
    )
    typed_paths = F.when(
        F.col("is_cut"), F.array_append(typed_paths, "too_deep ")
    ).otherwise(typed_paths)
    counts = (
        with_nodes(df.select(group_column, time_column, json_column), json_column)
        .select(group_column, time_column, F.explode(typed_paths).alias("typed"))
        .withColumn("json_type", F.substring_index("typed", " ", 1))
        .withColumn("path", F.expr("substr(typed, length(json_type) + 2)"))
        .groupBy(group_column, "path", "json_type")
        .agg(F.count("*").alias("n_documents"), F.min(time_column).alias("first_seen"))
    )
    non_null_type = F.when(F.col("json_type") != "null", F.col("json_type"))
    has_type_conflict = ~F.min(non_null_type).eqNullSafe(F.max(non_null_type))
    return with_group_totals(counts, ["path"], conflict=has_type_conflict)
