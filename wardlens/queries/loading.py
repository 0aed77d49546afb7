"""Queries that read and write code lists, extracts and hospital exports."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.plans.extraction import cut_extracts
from wardlens.queries._inputs import load_allow_list
from wardlens.records import Records
from wardlens.runtime import resolve_output_dir
from wardlens.sinks.extracts import write_extracts
from wardlens.sinks.versions import write_table
from wardlens.sources import exports, extracts
from wardlens.sources.code_lists import parse_code_lines
from wardlens.sources.extracts import ExtractPaths
from wardlens.sources.tables import CHART_EVENTS, CODE_LISTS, EXPORT_FILES


def _read_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.split_csv_texts(EXPORT_FILES.read(spark, data_dir))


def _read_export_records(spark: SparkSession, data_dir: str) -> Records:
    return Records.from_stacked(
        exports.parse_export_records(_read_export_lines(spark, data_dir))
    )


def load_code_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the distinct item codes in each allow-list."""
    return parse_code_lines(CODE_LISTS.read(spark, data_dir)).distinct()


def load_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the three extracts as typed records, skipping malformed lines and applying the allow-lists."""
    return extracts.read_extracts(spark, ExtractPaths.of_tables(data_dir)).stacked()


def load_chart_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the allow-listed readings from the chart extract."""
    paths = ExtractPaths.of_tables(data_dir)
    return extracts.load_extract(spark, "chart", paths.chart, paths.chart_codes)


def load_lab_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the allow-listed results from the lab extract."""
    paths = ExtractPaths.of_tables(data_dir)
    return extracts.load_extract(spark, "lab", paths.lab, paths.lab_codes)


def load_diagnosis_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load patient IDs and codes from the diagnosis extract, which has no allow-list."""
    return extracts.load_extract(
        spark, "diagnosis", ExtractPaths.of_tables(data_dir).diagnosis
    )


def extract_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine extract lines that would fail in strict mode, and return them with their rejection reasons."""
    rejects_df = extracts.find_rejects(spark, ExtractPaths.of_tables(data_dir))
    return write_table(
        rejects_df.select("kind", "line_id", "reason", "line"),
        resolve_output_dir(spark, output, "quarantine"),
    )


def raw_export_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load complete records from the CSV exports, resolving columns by header name and quarantining malformed rows."""
    return exports.load_exports(
        _read_export_lines(spark, data_dir), quarantine=output
    ).stacked()


def ingest_raw_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the chart exports into typed readings."""
    return _read_export_records(spark, data_dir).chart


def ingest_raw_lab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the lab exports into typed results."""
    return _read_export_records(spark, data_dir).labs


def ingest_raw_diagnoses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the diagnosis exports into patient IDs and codes."""
    return _read_export_records(spark, data_dir).diagnoses


def csv_as_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the exports as SQL tables with string columns, and count non-empty and distinct values per column."""
    lines_df = _read_export_lines(spark, data_dir)
    exports.register_exports(lines_df)
    return exports.profile_exports(lines_df)


def raw_export_to_extracts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the three study extracts from the raw exports, then read them back."""
    allow_lists = (load_allow_list(spark, data_dir, name) for name in ("chart", "lab"))
    extract_paths = cut_extracts(
        _read_export_records(spark, data_dir),
        *allow_lists,
        resolve_output_dir(spark, output, "extracts")
    )
    return extracts.read_extracts(spark, extract_paths).stacked()


def export_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all valid chart events to a headerless CSV extract, then read it back."""
    written_extracts = write_extracts(
        {"chart": CHART_EVENTS.read(spark, data_dir)},
        resolve_output_dir(spark, output, "export"),
    )
    return extracts.load_extract(spark, "chart", written_extracts["chart"].folder)
