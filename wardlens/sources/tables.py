"""Parquet source tables in a data directory. Explicit schemas avoid a schema inference job and skip unused columns."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from wardlens.records import Records


@dataclass(frozen=True)
class SourceTable:
    """A source table's name, read schema, and the select expressions that alias its columns."""

    name: str
    schema: str
    columns: tuple[str, ...] = ("*",)

    def path(self, data_dir: str) -> str:
        return f"{data_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return (
            spark.read.schema(self.schema)
            .parquet(self.path(data_dir))
            .selectExpr(*self.columns)
        )


EVENT_SCHEMA = "row_id bigint, subject_id bigint, itemid string, charttime timestamp_ntz, storetime timestamp_ntz, valuenum double"
EVENT_COLUMNS = (
    "row_id",
    "subject_id AS patient_id",
    "itemid AS code",
    "charttime AS ts",
    "valuenum AS value",
    "storetime AS stored_at",
)
LINE_SCHEMA = "line_id bigint, line string"

CHART_EVENTS = SourceTable("chart_events", EVENT_SCHEMA, EVENT_COLUMNS)
LAB_EVENTS = SourceTable("lab_events", EVENT_SCHEMA, EVENT_COLUMNS)
DIAGNOSES = SourceTable(
    "diagnoses",
    "row_id bigint, subject_id bigint, icd9_code string, storetime timestamp_ntz",
    (
        "row_id",
        "subject_id AS patient_id",
        "icd9_code AS code",
        "storetime AS stored_at",
    ),
)
RECORD_TABLES = (CHART_EVENTS, LAB_EVENTS, DIAGNOSES)

CHART_EXTRACT = SourceTable("chart_extract", LINE_SCHEMA)
LAB_EXTRACT = SourceTable("lab_extract", LINE_SCHEMA)
DIAGNOSIS_EXTRACT = SourceTable("diagnosis_extract", LINE_SCHEMA)
CODE_LISTS = SourceTable("code_lists", "list_name string, line string")
EXPORT_FILES = SourceTable(
    "export_files", "kind string, file_path string, csv_text string"
)


def read_source_records(spark: SparkSession, data_dir: str) -> Records:
    """Read all typed chart events, lab results and diagnoses, including incomplete records."""
    return Records(*(table.read(spark, data_dir) for table in RECORD_TABLES))
