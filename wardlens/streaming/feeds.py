"""Streaming file sources, and table replay for backfilling streaming jobs from historical data."""

import math
from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from wardlens.functions.times import interval_index
from wardlens.runtime import run_concurrently, new_scratch_dir
from wardlens.sinks.files import write_text
from wardlens.sources.tables import SourceTable

MAX_BYTES_PER_TRIGGER = 32 * 2**30
REPLAY_BATCHES = 3
FILES_PER_REPLAY_BATCH = 4


def _create_stream_reader(
    spark: SparkSession, batch_bytes: int | None
) -> DataStreamReader:
    return (
        spark.readStream.option("maxBytesPerTrigger", batch_bytes)
        if batch_bytes
        else spark.readStream
    )


def read_table_stream(
    spark: SparkSession,
    table: SourceTable,
    folder: str,
    batch_bytes: int | None = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Stream the Parquet files arriving in ``folder``, with the same columns as ``table.read``.

    Each micro-batch reads up to ``batch_bytes``, but always at least one file. Remaining files go to later batches.
    """
    return (
        _create_stream_reader(spark, batch_bytes)
        .schema(table.schema)
        .parquet(folder)
        .selectExpr(*table.columns)
    )


def read_line_stream(
    spark: SparkSession, folder: str, batch_bytes: int | None = MAX_BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream the text files arriving in ``folder`` as one row per ``line``, with its ``file_path``."""
    text_df = _create_stream_reader(spark, batch_bytes).text(folder, lineSep="\n")
    return text_df.selectExpr("_metadata.file_path AS file_path", "value AS line")


def replay_table(
    spark: SparkSession,
    table: SourceTable,
    data_dir: str,
    batch_bytes: int = MAX_BYTES_PER_TRIGGER,
) -> DataFrame:
    """Replay a stored table as a stream of about three micro-batches, or more if ``batch_bytes`` requires it.

    Batch boundaries depend on the file layout, so use this for jobs whose result is independent of batching. A file
    source never splits a file across batches, so a table with only one or two files is first rewritten as smaller
    files in the shared scratch directory.
    """
    source_dir = table.path(data_dir)
    source_df = spark.read.schema(table.schema).parquet(source_dir)
    if len(source_df.inputFiles()) < REPLAY_BATCHES:
        source_dir = new_scratch_dir(spark, table.name)
        rows_per_file = math.ceil(
            source_df.count() / (REPLAY_BATCHES * FILES_PER_REPLAY_BATCH)
        )
        source_df.write.option("maxRecordsPerFile", rows_per_file).parquet(source_dir)
    files_df = spark.read.format("binaryFile").load(source_dir)
    (target_bytes,) = files_df.selectExpr(
        f"ceil(sum(length) / {REPLAY_BATCHES} + avg(length) / 2)"
    ).first()
    return read_table_stream(spark, table, source_dir, min(target_bytes, batch_bytes))


def replay_tables(
    spark: SparkSession, tables: Sequence[SourceTable], data_dir: str
) -> list[DataFrame]:
    """Replay several tables together, so that each micro-batch reads the next files from every table."""
    return run_concurrently(
        spark, lambda table: replay_table(spark, table, data_dir), tables
    )


def replay_tables_by_cutoff(
    spark: SparkSession,
    tables: Sequence[SourceTable],
    data_dir: str,
    cutoffs: Sequence[datetime],
) -> Iterator[list[DataFrame]]:
    """Replay tables in deliveries, splitting rows by ``storetime`` at the ascending ``cutoffs``.

    Yields the streams after each delivery. A job that catches up after every yield processes each delivery as one
    micro-batch, so batching is independent of the file layout. Rows with a null ``storetime`` come first.

    The tables are not copied. Each delivery writes a marker file, and the marker stream is joined to each static table.
    """
    marker_dir = new_scratch_dir(spark, "deliveries")

    def build_stream(table: SourceTable, markers_df: DataFrame) -> DataFrame:
        source_df = spark.read.schema(table.schema).parquet(table.path(data_dir))
        indexed_df = source_df.withColumn(
            "delivery", interval_index("storetime", cutoffs)
        )
        return (
            indexed_df.join(F.broadcast(markers_df), "delivery")
            .drop("delivery")
            .selectExpr(*table.columns)
        )

    for delivery_id in range(len(cutoffs) + 1):
        write_text(spark, f"{marker_dir}/{delivery_id}.txt", str(delivery_id))
        markers_df = spark.readStream.text(marker_dir).selectExpr(
            "int(value) AS delivery"
        )
        yield [build_stream(table, markers_df) for table in tables]
