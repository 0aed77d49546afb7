"""Test helpers for building small datasets, querying a data directory with DuckDB and comparing results."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from wardlens.records import Records
from wardlens.runtime import create_small_dataframe
from wardlens.sinks import versions
from wardlens.sinks.files import write_text

READING_SCHEMA = "patient_id bigint, code string, ts timestamp_ntz, value double"
DIAGNOSIS_SCHEMA = "patient_id bigint, code string"
START = datetime(2101, 1, 1)


def at(hours: float = 0, minutes: float = 0, seconds: float = 0) -> datetime:
    return START + timedelta(hours=hours, minutes=minutes, seconds=seconds)


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stop_before_publishing(table: str, number: int) -> Iterator[None]:
    """Interrupt a job after it writes the files for batch ``number`` of ``table``, but before it commits them."""

    def write_marker_or_fail(spark: SparkSession, path: str, text: str) -> None:
        *_, table_dir, _, marker_name = path.split("/")
        if table_dir == table and versions.Version.parse(marker_name).last == number:
            raise InterruptedError
        write_text(spark, path, text)

    with patch.object(versions, "write_text", write_marker_or_fail):
        yield


def get_executed_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute a DataFrame and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        if node.nodeName().endswith("QueryStage"):
            return sum_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return records_written + sum(
            sum_shuffle_records(node.children().apply(i))
            for i in range(node.children().size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan().executedPlan())


def make_records(
    spark: SparkSession,
    chart: Iterable[tuple] = (),
    labs: Iterable[tuple] = (),
    diagnoses: Iterable[tuple] = (),
) -> Records:
    return Records(
        create_small_dataframe(spark, chart, READING_SCHEMA),
        create_small_dataframe(spark, labs, READING_SCHEMA),
        create_small_dataframe(spark, diagnoses, DIAGNOSIS_SCHEMA),
    )


def _row_sort_key(row: Sequence) -> tuple:
    """Sort by non-float columns first, so that floating-point noise cannot reorder rows."""
    cells = [(value is None, value) for value in row]
    return [
        (True, None) if isinstance(value, float) else cell
        for value, cell in zip(row, cells)
    ], cells


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows of a DataFrame as a sorted list of tuples."""
    return sort_rows(df.select(*columns or "*").collect())


def sort_rows(rows: Iterable[Sequence]) -> list[tuple]:
    return sorted(map(tuple, rows), key=_row_sort_key)


def run_sql(sql: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')"
            )
        return connection.sql(sql).to_arrow_table()


def assert_same_table(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and comparing floats with a 1e-9 tolerance."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    assert actual.num_rows == expected.num_rows
    fields = sorted(actual.schema, key=lambda field: pa.types.is_floating(field.type))
    sort_keys = [(field.name, "ascending") for field in fields]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in fields:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(expected_col.is_null()), field.name
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-9,
                err_msg=field.name,
            )
        else:
            assert actual_col.equals(expected_col), field.name


def pairwise_auc(scores: Sequence[float], labels: Sequence[int]) -> float:
    """Compute ROC AUC by comparing all positive-negative pairs."""
    scores = np.asarray(scores)
    labels = np.asarray(labels)
    return float(
        (np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1) / 2
    )
