"""Test helpers for building small tables, running SQL in DuckDB and comparing results."""

import math
import os
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from feedlake.sources.tables import SCHEMAS, table_path

START = datetime(2024, 1, 25, tzinfo=UTC)


def sample_data_dir(scale: str) -> str:
    """Return the sample data directory for a scale factor, such as `sf0.01`."""
    if not (base_dir := os.environ.get("TEST_DATA_DIR")):
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return f"{base_dir}/{scale}"


def sample_table(scale: str, name: str) -> pa.Table:
    return pq.read_table(table_path(sample_data_dir(scale), name))


def at(seconds: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from `START`."""
    return START + timedelta(seconds=seconds, **timedelta_kwargs)


def write_input_file(data_dir: Path, name: str, rows: list[dict] | pa.Table) -> None:
    """Append a Parquet file to an input table. Missing columns are null; later files count as newer."""
    table_dir = Path(table_path(str(data_dir), name))
    table_dir.mkdir(parents=True, exist_ok=True)
    if not isinstance(rows, pa.Table):
        rows = pa.Table.from_pylist(
            rows, to_arrow_schema(StructType.fromDDL(SCHEMAS[name]))
        )
    pq.write_table(
        rows, table_dir / f"part-{len(list(table_dir.iterdir())):04d}.parquet"
    )


def add_write_log_columns(rows: list[dict], first_seq: int = 1) -> list[dict]:
    """Add defaults for the common write log columns, including consecutive sequence numbers."""
    defaults = {"ts": START, "stored_at": START, "tier": "both"}
    return [{"seq": seq, **defaults, **row} for seq, row in enumerate(rows, first_seq)]


def create_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    """Create a small DataFrame via Arrow, so reading it does not require a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def evaluate(
    spark: SparkSession, expression: Column, data_type: str, values: list
) -> list:
    """Evaluate an expression over a column named `value` and return the results in input order."""
    indexed_df = create_df(
        spark, f"place int, value {data_type}", list(enumerate(values))
    )
    return [
        result
        for _, result in collect_sorted_tuples(indexed_df.select("place", expression))
    ]


def get_query_plan(df: DataFrame) -> str:
    """Return the output of `df.explain("formatted")` as a string."""
    sql_utils = df.sparkSession._jvm.PythonSQLUtils
    return sql_utils.explainString(df._jdf.queryExecution(), "formatted")


def await_and_count_stages(spark: SparkSession, query: StreamingQuery) -> int:
    """Wait for a streaming query to terminate and return the number of stages it ran."""
    query.awaitTermination()
    spark._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(str(query.runId)))
    stages = map(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return sum(1 for stage in stages if stage and stage.numCompletedTasks)


def data_files(directory: Path) -> set[Path]:
    return set(directory.rglob("*.parquet"))


def run_duckdb_query(data_dir: str | Path, sql: str) -> pa.Table:
    """Run `sql` in DuckDB, with the tables in `data_dir` registered as views."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{source}')"
        )
    return pa.table(connection.sql(sql))


def collect_dicts(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dicts. Timestamps are returned in UTC regardless of the system time zone."""
    return (result.toArrow() if isinstance(result, DataFrame) else result).to_pylist()


def collect_sorted_tuples(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only `columns`."""
    rows = collect_dicts(result)
    return sort_rows(tuple(row[name] for name in columns or row) for row in rows)


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first. Floats are compared last so rounding errors do not reorder rows."""

    def value_sort_key(value):
        return (
            value is not None,
            repr(value) if isinstance(value, list | dict) else value or 0,
        )

    def row_sort_key(row):
        non_float_keys = [
            value_sort_key(value) for value in row if not isinstance(value, float)
        ]
        return [
            (is_not_null, type(value).__name__, value)
            for is_not_null, value in non_float_keys
        ], repr(row)

    return sorted(rows, key=row_sort_key)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that both results have the same columns and rows, ignoring row order."""
    actual, expected = (
        r.toArrow() if isinstance(r, DataFrame) else r for r in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    actual_rows = collect_sorted_tuples(actual)
    expected_rows = collect_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"
