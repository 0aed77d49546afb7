"""Parse raw text fields into typed values and quarantine records that fail validation."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from wardlens.functions.columns import evaluate_once
from wardlens.functions.text import parse_number, parse_time
from wardlens.runtime import new_scratch_dir
from wardlens.sinks.versions import VersionedFolder

log = logging.getLogger(__name__)

RECORD_COLUMNS = ("kind", "patient_id", "code", "ts", "value")
REJECT_REASON_EXPR = """CASE
    WHEN coalesce(patient_id, '') = '' OR coalesce(code, '') = '' THEN 'missing_field'
    WHEN kind = 'diagnosis' THEN NULL
    WHEN coalesce(time_text, '') = '' OR coalesce(value_text, '') = '' THEN 'missing_field'
    WHEN ts IS NULL THEN 'bad_time'
    WHEN value IS NULL OR abs(value) = double('infinity') THEN 'bad_value'
END"""


class MalformedRecordError(ValueError):
    """Raised in strict mode when a record cannot be parsed."""


def convert_fields(raw_df: DataFrame) -> DataFrame:
    """Replace ``time_text`` and ``value_text`` with typed ``ts`` and ``value`` columns, and add a reject ``reason``.

    ``reason`` is null for valid records. Otherwise it is the first failed check: ``missing_field``, ``bad_time``
    or ``bad_value``. Records whose ``kind`` is diagnosis require only ``patient_id`` and ``code``.
    """
    typed_df = raw_df.select(
        "*", evaluate_once(ts=parse_time("time_text"), value=parse_number("value_text"))
    )
    return typed_df.withColumn("reason", F.expr(REJECT_REASON_EXPR)).drop(
        "time_text", "value_text"
    )


def select_valid_records(converted_df: DataFrame) -> DataFrame:
    """Return the valid records, with the schema of :meth:`wardlens.records.Records.stacked`."""
    return converted_df.where("reason IS NULL").select(*RECORD_COLUMNS)


def materialize_converted(converted_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Write parsed rows to the shared scratch directory so parsing runs once, and return the valid and rejected rows.

    The raw line and its source metadata are kept only for rejected rows, which keeps the stored table small.
    """
    spark = converted_df.sparkSession
    meta_cols = [name for name in converted_df.columns if name not in RECORD_COLUMNS]
    compact_df = converted_df.selectExpr(
        *RECORD_COLUMNS,
        *(f"IF(reason IS NULL, NULL, {name}) AS {name}" for name in meta_cols),
    )
    scratch_dir = new_scratch_dir(spark, "parsed")
    compact_df.write.parquet(scratch_dir)
    stored_df = spark.read.schema(compact_df.schema).parquet(scratch_dir)
    return select_valid_records(stored_df), stored_df.where(
        "reason IS NOT NULL"
    ).select("kind", *meta_cols)


def quarantine_rejects(
    rejected_df: DataFrame, strict: bool, quarantine_dir: str | None
) -> None:
    """Write rejected lines to ``quarantine_dir`` (or a shared scratch directory if unset) and log the count and path.

    With ``strict``, any rejected line then raises :class:`MalformedRecordError`. The check is eager so that the job
    fails before it writes any results.
    """
    spark = rejected_df.sparkSession
    observation = Observation()
    observed_df = rejected_df.observe(observation, F.count("*").alias("lines"))
    path = VersionedFolder(
        spark, quarantine_dir or new_scratch_dir(spark, "quarantine")
    ).replace(observed_df.write.parquet)
    if count := observation.get["lines"]:
        log.warning("Set aside %d malformed lines in %s", count, path)
        if strict:
            first_reject = (
                spark.read.schema(rejected_df.schema).parquet(path).first().asDict()
            )
            raise MalformedRecordError(
                ", ".join(f"{name}={value!r}" for name, value in first_reject.items())
            )
