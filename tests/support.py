"""Test helpers for comparing actual and expected results."""

import math
import os
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count
from pathlib import Path
from unittest.mock import patch
from uuid import uuid4

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tocsin.sources import store


def sample_dir(scale: str) -> str:
    """Return the sample dataset directory for a scale factor, such as 'sf0.001'."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def wall(text: str) -> datetime:
    return datetime.fromisoformat(text)


def utc(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _normalise_table(table: DataFrame | pa.Table) -> pa.Table:
    """Convert to Arrow and cast timezone-aware timestamps to naive UTC to match the SQL query results."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = [
        (
            column.cast(pa.timestamp("us"))
            if pa.types.is_timestamp(column.type)
            else column
        )
        for column in table
    ]
    return pa.table(columns, names=table.column_names)


def to_records(table: DataFrame | pa.Table) -> list[dict]:
    return _normalise_table(table).to_pylist()


def to_pandas(table: DataFrame | pa.Table):
    return _normalise_table(table).to_pandas()


def _sort_key(row: tuple) -> tuple:
    non_floats = [str(value) for value in row if not isinstance(value, float)]
    return non_floats, [
        f"{value + 0.0:.5f}" for value in row if isinstance(value, float)
    ]


def to_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, preserving their order."""
    return list(
        zip(*(column.to_pylist() for column in _normalise_table(table)), strict=True)
    )


def _values_equal(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_equal, left, right))
    if isinstance(left, float) and isinstance(right, int | float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=2e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that two tables or lists of tuples are equal as multisets of rows, comparing floats to about 1e-9."""
    actual_rows, expected_rows = (
        sorted(s if isinstance(s, list) else to_tuples(s), key=_sort_key)
        for s in (actual, expected)
    )
    mismatches = [
        pair
        for pair in zip(actual_rows, expected_rows, strict=False)
        if pair[0] != pair[1] and not _values_equal(*pair)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} rows differ, first:\n got    {mismatches[0][0]}\n wanted {mismatches[0][1]}"
    assert len(actual_rows) == len(expected_rows)


def assert_quartiles(row: dict, values: np.ndarray, tolerance: float) -> None:
    """Assert that the row has the exact min and max of ``values`` and quartiles with rank error within ``tolerance``."""
    assert (row["min_value"], row["max_value"]) == (values.min(), values.max())
    for quantile in (0.25, 0.5, 0.75):
        lower_bound = np.quantile(values, quantile - tolerance, method="lower")
        assert (
            lower_bound
            <= row[f"q{quantile * 100:.0f}"]
            <= np.quantile(values, quantile + tolerance, method="higher")
        )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB query with each Parquet table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def make_arrow_table(rows: list, schema: str) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Columns missing from a dict are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def table(spark: SparkSession, rows: list, schema: str) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(rows, schema), StructType.fromDDL(schema)
    )


def evaluate_expression(
    spark: SparkSession,
    expression: Callable[[Column], Column],
    values: list,
    data_type: str,
) -> list:
    """Evaluate a column expression on each value and return the results."""
    df = table(spark, [(value,) for value in values], f"value {data_type}")
    return [
        result
        for (result,) in to_tuples(df.select(expression(df.value).alias("result")))
    ]


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    previous_conf = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def shuffled_rows(
    spark: SparkSession, metric: str = "shuffleWriteRecords"
) -> Iterator[list[int]]:
    """Yield a list populated on exit with the shuffle record count, or another ``metric``, of each stage in the block."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    counts = []
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield counts
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    # In a long-running session, Spark evicts skipped stages from the status store immediately.
    counts.extend(
        getattr(status_store.lastStageAttempt(stage_id), metric)()
        for stage_id in stage_ids
        if tracker.getStageInfo(stage_id)
    )


class SimulatedCrash(Exception):
    """Raised to simulate a job failure."""


@contextmanager
def crash_at_commit(table_name: str, number: int = 1) -> Iterator[None]:
    """Fail a table's commits from commit ``number`` (1-based) onwards, after their data has been written."""
    commit_counter = count(1)
    new_version = store.new_version

    @contextmanager
    def failing_new_version(
        spark: SparkSession, table: str, **options
    ) -> Iterator[str]:
        with new_version(spark, table, **options) as version_dir:
            yield version_dir
            if table.endswith(f"/{table_name}") and next(commit_counter) >= number:
                raise SimulatedCrash

    with patch.object(store, "new_version", failing_new_version):
        yield
