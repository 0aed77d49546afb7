"""Headerless, unquoted extracts: ``patient,item,time,value`` for readings and ``patient,code`` for diagnoses."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.columns import evaluate_once
from wardlens.functions.text import strip_carriage_return
from wardlens.operators.concepts import flag_allow_listed
from wardlens.records import KINDS, Records, union_all
from wardlens.sources.code_lists import read_code_list
from wardlens.sources.fields import (
    convert_fields,
    quarantine_rejects,
    materialize_converted,
)
from wardlens.sources.lines import FileFormat, read_lines, with_line_numbers
from wardlens.sources.tables import (
    CHART_EXTRACT,
    CODE_LISTS,
    DIAGNOSIS_EXTRACT,
    LAB_EXTRACT,
)

READING_FIELDS = ("patient_id", "code", "time_text", "value_text")
DIAGNOSIS_FIELDS = ("patient_id", "code")


@dataclass(frozen=True)
class ExtractPaths:
    """Paths to the three extracts and two allow-lists: text files, directories of them, or Parquet tables of lines.

    An extract without an allow-list is not filtered by item. If ``file_format`` is set, extracts in the other format
    are rejected.
    """

    chart: str
    lab: str
    diagnosis: str
    chart_codes: str | None = None
    lab_codes: str | None = None
    file_format: FileFormat | None = None

    @classmethod
    def of_tables(cls, data_dir: str) -> "ExtractPaths":
        tables = (CHART_EXTRACT, LAB_EXTRACT, DIAGNOSIS_EXTRACT, CODE_LISTS, CODE_LISTS)
        return cls(*(table.path(data_dir) for table in tables), "parquet")

    def by_kind(self) -> list[tuple[str, str, str | None]]:
        """Return the kind, path and allow-list path of each extract."""
        return list(
            zip(
                KINDS,
                (self.chart, self.lab, self.diagnosis),
                (self.chart_codes, self.lab_codes, None),
            )
        )


def parse_extract(
    lines: DataFrame, kind: str, allowed_codes: DataFrame | None = None
) -> DataFrame:
    """Parse batch or streaming lines, adding ``kind``, the typed fields and a rejection ``reason``.

    Every comma is treated as a delimiter, and extra fields are ignored. Empty lines and lines whose item is not in
    ``allowed_codes`` are filtered out before type conversion.
    """
    expected_fields = DIAGNOSIS_FIELDS if kind == "diagnosis" else READING_FIELDS
    field_exprs = [
        (
            f"get(fields, {index}) AS {name}"
            if name in expected_fields
            else f"string(NULL) AS {name}"
        )
        for index, name in enumerate(READING_FIELDS)
    ]
    df = (
        lines.where("line NOT IN ('', char(13))")
        .select(
            "*",
            evaluate_once(
                fields=F.split(
                    strip_carriage_return("line"), ",", len(expected_fields) + 1
                )
            ),
        )
        .selectExpr(f"'{kind}' AS kind", "* EXCEPT (fields)", *field_exprs)
    )
    if allowed_codes is not None:
        df = (
            flag_allow_listed(df, allowed_codes)
            .where("listed OR code IS NULL")
            .drop("listed")
        )
    return convert_fields(df)


def _parse(lines: DataFrame, kind: str, codes_path: str | None) -> DataFrame:
    return parse_extract(
        lines,
        kind,
        read_code_list(lines.sparkSession, codes_path, kind) if codes_path else None,
    )


def load_extract(
    spark: SparkSession,
    kind: str,
    path: str,
    codes_path: str | None = None,
    file_format: FileFormat | None = None,
) -> DataFrame:
    """Load the valid, allow-listed records from a single extract."""
    columns = (
        DIAGNOSIS_FIELDS
        if kind == "diagnosis"
        else ("patient_id", "code", "ts", "value")
    )
    return (
        _parse(read_lines(spark, path, file_format), kind, codes_path)
        .where("reason IS NULL")
        .select(*columns)
    )


def read_extracts(spark: SparkSession, paths: ExtractPaths) -> Records:
    """Read valid, allow-listed records from all three extracts for single-pass use. Each action reparses the text."""
    return Records(
        *(load_extract(spark, *source, paths.file_format) for source in paths.by_kind())
    )


def _parse_all(
    spark: SparkSession, paths: ExtractPaths
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Return the raw lines keyed by extract kind, and the union of all parsed records."""
    lines = {
        kind: read_lines(spark, path, paths.file_format)
        for kind, path, _ in paths.by_kind()
    }
    return lines, union_all(
        _parse(lines[kind], kind, codes_path) for kind, _, codes_path in paths.by_kind()
    )


def _add_reject_line_numbers(
    rejected_df: DataFrame, lines: dict[str, DataFrame]
) -> DataFrame:
    return union_all(
        with_line_numbers(
            rejected_df.where(f"kind = '{kind}'").select(
                "kind", "reason", *source_df.columns
            ),
            source_df,
        )
        for kind, source_df in lines.items()
    )


def find_rejects(spark: SparkSession, paths: ExtractPaths) -> DataFrame:
    """Return the ``kind``, ``line_id``, ``reason`` and raw ``line`` of every line that would fail a strict load.

    For text files, ``line_id`` is the line number within ``file_path``.
    """
    lines, parsed_df = _parse_all(spark, paths)
    return _add_reject_line_numbers(parsed_df.where("reason IS NOT NULL"), lines)


def load_extracts(
    spark: SparkSession,
    paths: ExtractPaths,
    strict: bool = False,
    quarantine: str | None = None,
) -> Records:
    """Parse all three extracts once into typed DataFrames. Patient IDs remain strings, so ``07`` and ``7`` differ.

    Malformed lines are quarantined, by default in the shared directory, and their count and location are logged. With
    ``strict``, they raise :class:`wardlens.sources.fields.MalformedRecordError` unless the allow-list excludes them.
    """
    lines, parsed_df = _parse_all(spark, paths)
    valid_df, rejected_df = materialize_converted(parsed_df)
    quarantine_rejects(_add_reject_line_numbers(rejected_df, lines), strict, quarantine)
    return Records.from_stacked(valid_df)
