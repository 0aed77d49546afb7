"""Read lines from splittable text files or from a Parquet table with one row per line."""

from typing import Literal
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wardlens.functions.columns import named_exprs
from wardlens.sinks.files import read_first_bytes, read_parquet_columns
from wardlens.sources.tables import LINE_SCHEMA

FileFormat = Literal["text", "parquet"]
# A Parquet file starts with its magic bytes, followed by the first field of a page header or of the footer.
PARQUET_MAGIC_PREFIX = b"PAR1\x15"


def is_parquet_table(
    spark: SparkSession, path: str, schema: str, file_format: FileFormat | None = None
) -> bool:
    """Return whether ``path`` contains Parquet rather than text, based on the content of its first file.

    Raises ``ValueError`` if the detected format conflicts with ``file_format`` or any file extension, or if the table
    is missing a column of ``schema``. Spark would silently read such files as garbage lines or nulls.
    """
    files = sorted(map(unquote, spark.read.text(path).inputFiles()))
    if not files:
        return file_format == "parquet"
    detected_format = (
        "parquet"
        if read_first_bytes(spark, files[0], len(PARQUET_MAGIC_PREFIX))
        == PARQUET_MAGIC_PREFIX
        else "text"
    )
    extension_format = (
        "parquet" if any(file.endswith(".parquet") for file in files) else None
    )
    if conflicting_formats := {file_format, extension_format} - {None, detected_format}:
        raise ValueError(
            f"{path} should hold {conflicting_formats.pop()} files, but {files[0]} is {detected_format}"
        )
    if detected_format == "parquet":
        actual_cols = {name.lower() for name in read_parquet_columns(spark, files[0])}
        if missing_cols := [
            name for name in StructType.fromDDL(schema).names if name not in actual_cols
        ]:
            raise ValueError(
                f"the table {path} lacks the columns {', '.join(missing_cols)}"
            )
    return detected_format == "parquet"


def read_lines(
    spark: SparkSession, path: str, file_format: FileFormat | None = None
) -> DataFrame:
    """Read one row per ``line`` with a unique ``line_id``, preserving carriage returns.

    Rows from text files also include ``file_path`` and ``split_start``, the offset of their input split. Their IDs
    increase monotonically within a split; :func:`with_line_numbers` converts them to line numbers.
    """
    if is_parquet_table(spark, path, LINE_SCHEMA, file_format):
        return spark.read.schema(LINE_SCHEMA).parquet(path)
    return spark.read.text(path, lineSep="\n").selectExpr(
        "_metadata.file_path AS file_path",
        "_metadata.file_block_start AS split_start",
        "monotonically_increasing_id() AS line_id",
        "value AS line",
    )


def with_line_numbers(subset_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Replace ``line_id`` with the 1-based line number within each file, for a subset of ``lines_df``.

    This requires an extra scan to count the lines in each split. Rows from a Parquet table keep their IDs.
    """
    if "split_start" not in lines_df.columns:
        return subset_df
    preceding_lines_expr = (
        "sum(size) OVER (PARTITION BY file_path ORDER BY split_start) - size"
    )
    offsets_df = (
        lines_df.groupBy("file_path", "split_start")
        .agg(*named_exprs(size="count(*)", first_id="min(line_id)"))
        .selectExpr(
            "file_path",
            "split_start",
            f"{preceding_lines_expr} - first_id + 1 AS shift",
        )
    )
    numbered_df = subset_df.join(offsets_df, ["file_path", "split_start"]).withColumn(
        "line_id", F.expr("line_id + shift")
    )
    return numbered_df.drop("split_start", "shift")
