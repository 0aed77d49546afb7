"""Helpers for running Python functions in Spark tasks and materializing results shared across jobs."""

import uuid
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

import wardlens
from wardlens.llm.arrays import slice_by_bytes
from wardlens.llm.files import create_empty_dir, publish_file
from wardlens.runtime import new_scratch_dir

# Bytes of text a task processes at a time. Keeps its working arrays to a few tens of megabytes.
BATCH_BYTES = 2 << 20

BatchFunction = Callable[[Iterator[pa.RecordBatch]], Iterator[dict]]

_shipped_contexts = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Make the library importable on the executors, once per application."""
    context = spark.sparkContext
    if context not in _shipped_contexts:
        package = Path(wardlens.__file__).parent
        if package.is_dir():
            archive = f"{create_empty_dir(spark, new_scratch_dir(spark, 'code'))}/{package.name}-{uuid.uuid4().hex}.zip"
            with publish_file(archive) as stream, zipfile.ZipFile(
                stream, "w", strict_timestamps=False
            ) as zip_file:
                for source in sorted(package.rglob("*.py")):
                    zip_file.write(source, source.relative_to(package.parent))
            context.addPyFile(archive)
        _shipped_contexts.add(context)


def store(df: DataFrame, label: str) -> DataFrame:
    """Materialize ``df`` as Parquet on shared storage and read it back, so the result survives executor loss."""
    path = new_scratch_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def utf8_bytes(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(name).cast("string"), F.lit("")).cast("binary")


def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    """Yield rows as dicts, one at a time. Intended for rows that describe large units of work, such as file splits."""
    return (
        batch.slice(i, 1).to_pylist()[0] for batch in batches for i in range(len(batch))
    )


def _as_arrow_function(
    spark: SparkSession, func: BatchFunction, schema: str
) -> Callable:
    ship_library(spark)
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            pa.RecordBatch.from_pydict(columns, arrow_schema)
            for columns in func(batches)
        )

    return run


def map_batches(df: DataFrame, func: BatchFunction, schema: str) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``. It must yield dicts of column name to NumPy array, Arrow array or list."""
    return df.mapInArrow(_as_arrow_function(df.sparkSession, func, schema), schema)


def map_groups(
    df: DataFrame, keys: list[str], func: BatchFunction, schema: str
) -> DataFrame:
    """Like :func:`map_batches`, but call ``func`` once per group with that group's batches."""
    return df.groupBy(*keys).applyInArrow(
        _as_arrow_function(df.sparkSession, func, schema), schema
    )


def make_text_udf(
    spark: SparkSession,
    func: Callable[..., pa.Array],
    return_type: str,
    batch_bytes: int = BATCH_BYTES,
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF that passes it about ``batch_bytes`` of text at a time, plus any other columns."""
    ship_library(spark)
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def run(*columns: pa.Array) -> pa.Array:
        chunks = [
            func(*(column[rows] for column in columns))
            for rows in slice_by_bytes(columns[0], batch_bytes)
        ]
        return pa.chunked_array(
            [chunk.cast(arrow_type) for chunk in chunks], arrow_type
        ).combine_chunks()

    # The UDF is deterministic. The flag only stops the optimizer from duplicating the call in downstream filters.
    return F.arrow_udf(run, spark_type).asNondeterministic()


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Expand a struct's fields into top-level columns, replacing existing columns with the same names."""
    name = unique_column_name(df, "fields")
    nested = df.withColumn(name, struct_col)
    return nested.withColumns(
        {field: F.col(name)[field] for field in nested.schema[name].dataType.names}
    ).drop(name)
