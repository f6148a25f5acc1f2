import pytest
from pyspark.sql import functions as F

from feedlake.llm import annotations
from feedlake.llm.annotations import annotate
from feedlake.runtime.session import temporary_settings
from feedlake.runtime.sizes import BROADCAST_SETTING
from feedlake.runtime.workspace import materialize
from tests.support import assert_same_rows, get_query_plan


@pytest.fixture(scope="module")
def stored(session):
    """Materialize three files with duplicate rows, null keys, a hot key and conflicting column names."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 0 WHEN id % 10 != 1 THEN id div 2 END AS key"
    conflicting_exprs = (
        f"id div 2 AS {name}" for name in ("block", "number", "found", "_metadata")
    )
    return materialize(
        session.range(300, numPartitions=3).selectExpr(key_expr, *conflicting_exprs)
    )


@pytest.fixture(autouse=True)
def nothing_fits(spark, monkeypatch):
    monkeypatch.setattr(annotations, "BLOCK_ROWS", 40)
    with temporary_settings(spark, {BROADCAST_SETTING: "-1"}):
        yield


def assert_annotation_matches_join(df, value_expr="-id", n_keys=100):
    keys_df = df.sparkSession.range(0, n_keys, 2, numPartitions=1)
    lookup_df = materialize(keys_df.selectExpr("id AS key", f"{value_expr} AS found"))
    annotated_df = annotate(df, "found", F.col("key"), lookup_df)
    assert_same_rows(annotated_df, df.drop("found").join(lookup_df, "key", "left"))
    return annotated_df


@pytest.mark.parametrize(
    "value",
    ["id > 9", "named_struct('id', nullif(id, 4), 'url', 'é')", "array(struct(id))"],
)
def test_annotates_materialized_rows_without_shuffle(stored, value):
    assert "Exchange" not in get_query_plan(
        assert_annotation_matches_join(stored, value)
    )


def test_row_addresses_survive_filter_and_repartition(stored):
    assert "Join" not in get_query_plan(
        assert_annotation_matches_join(stored.filter("number > 7").repartition(2))
    )


def test_empty_lookup_table_yields_null_annotations(stored):
    assert_annotation_matches_join(stored, n_keys=0)


def test_empty_input_returns_no_rows(stored):
    assert_annotation_matches_join(stored.filter("number < 0"))


def test_falls_back_to_join_without_row_addresses(stored):
    assert "Join" in get_query_plan(assert_annotation_matches_join(stored.distinct()))
