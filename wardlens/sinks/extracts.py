"""Write records as headerless, unquoted CSV extracts that round-trip through :mod:`wardlens.sources.extracts`."""

from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.text import format_time
from wardlens.operators.concepts import is_valid_reading
from wardlens.runtime import run_concurrently
from wardlens.sinks.files import list_names
from wardlens.sinks.versions import VersionedFolder

# Matches IDs and codes that are safe to write without quoting.
UNQUOTED_FIELD_PATTERN = r'\A[^,"\r\n]++\z'

# By default, the CSV writer trims significant spaces from codes and quotes IDs that start with the comment character.
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "comment": "\n",
    "lineSep": "\n",
}


class ExtractOutput(NamedTuple):
    """Output paths for an extract: its CSV directory and, if requested, a single merged file with the same lines."""

    folder: str
    merged_file: str | None


def _format_extract_fields(df: DataFrame) -> DataFrame:
    """Select the output fields, dropping records the format cannot represent. Timestamps are truncated to seconds."""
    valid_df = df.where(
        f"string(patient_id) RLIKE r'{UNQUOTED_FIELD_PATTERN}' AND code RLIKE r'{UNQUOTED_FIELD_PATTERN}'"
    )
    if "ts" not in df.columns:
        return valid_df.select("patient_id", "code")
    return valid_df.where(is_valid_reading()).select(
        "patient_id", "code", format_time("ts").alias("ts"), "value"
    )


def write_extracts(
    extracts: Mapping[str, DataFrame], root: str, merge: bool = False
) -> dict[str, ExtractOutput]:
    """Write each named DataFrame to a CSV directory, atomically replacing the previous contents of ``root``.

    Records with a missing timestamp, a missing or non-finite value, or a comma, quote or line break in an ID are
    dropped. ``merge`` also coalesces each directory into a single file for tools that require one. That file is
    written by a single task, so use it only for extracts that fit on one machine.
    """
    spark = next(iter(extracts.values())).sparkSession

    def write_extract(path: str, name: str) -> None:
        _format_extract_fields(extracts[name]).write.options(**CSV_OPTIONS).csv(
            f"{path}/{name}"
        )
        if merge:
            spark.read.text(f"{path}/{name}", lineSep="\n").coalesce(1).write.text(
                f"{path}/{name}.merged"
            )

    VersionedFolder(spark, root).replace(
        lambda path: run_concurrently(spark, partial(write_extract, path), extracts)
    )
    return {name: find_extract(spark, root, name) for name in extracts}


def find_extract(spark: SparkSession, root: str, name: str) -> ExtractOutput:
    """Return the paths of extract ``name`` from the last successful :func:`write_extracts` call on ``root``."""
    extract_dir = f"{VersionedFolder(spark, root).current()}/{name}"
    merged_files = list_names(spark, f"{extract_dir}.merged")
    return ExtractOutput(
        extract_dir, f"{extract_dir}.merged/{merged_files[0]}" if merged_files else None
    )
