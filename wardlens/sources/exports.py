"""Readers for hospital exports: CSV files with one record per line and a separate header per file.

Spark's CSV reader applies one header to every file in a directory by position, which silently swaps fields when the
column order differs. This module attaches each file's own ``header`` to its lines and resolves fields by name.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from wardlens.functions.codes import is_one_of, quoted
from wardlens.functions.columns import evaluate_once, named_exprs
from wardlens.functions.text import (
    split_csv_line,
    parse_csv_header,
    unquote_csv_field,
    strip_carriage_return,
)
from wardlens.records import KINDS, Records, union_all
from wardlens.runtime import collect_bounded, materialize, get_shuffle_partitions
from wardlens.sources.fields import (
    select_valid_records,
    convert_fields,
    quarantine_rejects,
    materialize_converted,
)
from wardlens.sources.lines import read_lines

VIEW_NAMES = {"chart": "CHART", "lab": "LAB", "diagnosis": "Diagnostics"}
MAX_COLUMNS = 10_000
BROADCAST_HEADER_BYTES = 64 * 2**20
OVERSIZED_BYTES = 2**20
LINES_PER_CHUNK = 2_000

# Captures the first non-empty line, skipping any byte order mark (BOM).
FIRST_LINE_PATTERN = r"\A\x{FEFF}?+(?:\r?\n)*+([^\n]*+)"
# Maps each record field to a SQL expression that gives its source column name for each export kind.
SOURCE_COLUMNS = {
    "patient_id": "'SUBJECT_ID'",
    "code": "IF(kind = 'diagnosis', 'ICD9_CODE', 'ITEMID')",
    "time_text": "IF(kind = 'diagnosis', NULL, 'CHARTTIME')",
    "value_text": "IF(kind = 'diagnosis', NULL, 'VALUENUM')",
}


def _repartition_in_chunks(files: DataFrame) -> DataFrame:
    """Split each file's ``lines`` into chunks and repartition them across tasks."""
    return (
        files.withColumn(
            "start",
            F.expr(
                f"explode(sequence(0, greatest(size(lines) - 1, 0), {LINES_PER_CHUNK}))"
            ),
        )
        .withColumn("lines", F.expr(f"slice(lines, start + 1, {LINES_PER_CHUNK})"))
        .repartition(get_shuffle_partitions(files.sparkSession), "file_path", "start")
    )


def _with_header(files: DataFrame) -> DataFrame:
    return (
        files.select(
            "*",
            evaluate_once(opening=F.regexp_extract("csv_text", FIRST_LINE_PATTERN, 1)),
        )
        .withColumn("first_line", strip_carriage_return("opening"))
        .where("first_line != ''")
        .select("*", evaluate_once(header=parse_csv_header("first_line")))
    )


def _with_lines(files: DataFrame) -> DataFrame:
    """Return each file's ``header`` and an array of the non-empty ``lines`` that follow it."""
    raw_lines = F.split(F.regexp_replace("csv_text", FIRST_LINE_PATTERN, ""), "\n")
    lines = evaluate_once(lines=F.array_remove(F.array_remove(raw_lines, ""), "\r"))
    return _with_header(files).select("kind", "file_path", "header", lines)


def split_csv_texts(files: DataFrame) -> DataFrame:
    """Split the file contents in ``csv_text`` into rows of ``kind``, ``file_path``, ``header`` and ``line``.

    The header is the first non-empty line, with any BOM removed. It produces a row with a null ``line`` so that
    header-only files still contribute their column names; filtering to just those rows avoids splitting the text.
    Only lines from oversized files are shuffled, so that they can be parsed in parallel.
    """
    is_oversized = F.octet_length("csv_text") > OVERSIZED_BYTES
    dfs = [
        _with_header(files).withColumn("line", F.expr("string(NULL)")),
        _with_lines(files.where(~is_oversized)).withColumn("line", F.explode("lines")),
        _repartition_in_chunks(_with_lines(files.where(is_oversized))).withColumn(
            "line", F.explode("lines")
        ),
    ]
    return union_all(df.select("kind", "file_path", "header", "line") for df in dfs)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or directory into the same format as :func:`split_csv_texts`, without ``kind``.

    Large files are split across tasks. A first pass finds each file's header and maps it to the file's input splits.
    The headers are then joined to the lines by split, using a broadcast join if they are small enough.
    """
    lines = read_lines(spark, path, "text").where("line NOT IN ('', char(13))")
    first_line_expr = (
        "first(opening) OVER (PARTITION BY file_path ORDER BY split_start)"
    )
    split_keys = ["file_path", "split_start"]
    headers = materialize(
        lines.groupBy(*split_keys)
        .agg(*named_exprs(opening="min(struct(line_id, line))"))
        .selectExpr(*split_keys, f"{first_line_expr} AS opening")
        .withColumn("first_line", strip_carriage_return("opening.line"))
        .select(
            *split_keys,
            F.expr("opening.line_id AS header_id"),
            parse_csv_header("first_line").alias("header"),
        )
    )
    header_bytes = headers.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()[0]
    joined_df = lines.join(
        F.broadcast(headers) if header_bytes <= BROADCAST_HEADER_BYTES else headers,
        split_keys,
    )
    return joined_df.selectExpr(
        "file_path", "header", "IF(line_id != header_id, line, NULL) AS line"
    )


def read_export_lines(
    spark: SparkSession, chart: str, lab: str, diagnosis: str
) -> DataFrame:
    """Read and union the lines of the three exports. Each path may be a CSV file or a directory."""
    paths = zip(KINDS, (chart, lab, diagnosis))
    return union_all(
        read_csv_lines(spark, path).selectExpr(f"'{kind}' AS kind", "*")
        for kind, path in paths
    )


def _field_expr(name: str) -> str:
    return f"get(fields, int(array_position(header, {name})) - 1)"


def _with_fields(lines: DataFrame, column_map: Mapping[str, str]) -> DataFrame:
    """Add a string column per key in ``column_map``, whose values are SQL expressions that give the header name."""
    return (
        lines.where("line IS NOT NULL")
        .select("*", evaluate_once(record=strip_carriage_return("line")))
        .select("*", evaluate_once(fields=split_csv_line("record")))
        .select(
            "*",
            evaluate_once(
                **{
                    column: F.expr(_field_expr(name))
                    for column, name in column_map.items()
                }
            ),
        )
        .select(
            *lines.columns,
            *(unquote_csv_field(column).alias(column) for column in column_map),
        )
    )


def parse_string_columns(lines: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Parse ``columns`` from each record as strings. Missing fields become empty strings."""
    column_map = {f"field_{index}": quoted(name) for index, name in enumerate(columns)}
    parsed_df = _with_fields(lines, column_map).selectExpr(
        *(f"coalesce({column}, '')" for column in column_map)
    )
    return parsed_df.toDF(*columns)


def _collect_column_names(lines: DataFrame, *keys: str) -> list[Row]:
    names_df = lines.where("line IS NULL").selectExpr(
        *keys, "posexplode(header) AS (place, name)"
    )
    rows = collect_bounded(
        names_df.groupBy(*keys, "name").agg(*named_exprs(place="min(place)")),
        MAX_COLUMNS,
        "CSV columns",
    )
    return sorted(rows, key=lambda row: (row.place, row.name))


def default_table_name(path: str) -> str:
    """Derive a table name from the trailing word characters of ``path``, ignoring ``.csv``, or use the full path."""
    return (
        re.split(r"\W", path.rstrip("/").removesuffix(".csv"), flags=re.ASCII)[-1]
        or path
    )


def register_csv(spark: SparkSession, path: str, name: str | None = None) -> DataFrame:
    """Read CSV files with headers into a DataFrame of string columns and register it as a temp view."""
    lines = read_csv_lines(spark, path)
    df = parse_string_columns(lines, [row.name for row in _collect_column_names(lines)])
    df.createOrReplaceTempView(
        f"`{(name or default_table_name(path)).replace('`', '``')}`"
    )
    return df


def register_exports(lines: DataFrame) -> list[str]:
    """Register the exports as the temp views ``CHART``, ``LAB`` and ``Diagnostics``, and return the view names."""
    column_rows = _collect_column_names(lines.where(is_one_of("kind", KINDS)), "kind")
    for kind, view_name in VIEW_NAMES.items():
        columns = [row.name for row in column_rows if row.kind == kind]
        parse_string_columns(
            lines.where(f"kind = '{kind}'"), columns
        ).createOrReplaceTempView(view_name)
    return list(VIEW_NAMES.values())


def profile_exports(lines: DataFrame) -> DataFrame:
    """Profile all three exports in a single pass. For each ``table_name`` and ``column_name``, return the table's
    row count (``records``) and the column's non-empty (``filled``) and distinct (``distinct_values``) value counts.
    """
    # An extra entry with a null column name counts the table's records. For duplicate column names, the first is used.
    names_expr = "array_append(array_distinct(header), string(NULL))"
    cells_expr = f"transform({names_expr}, name -> named_struct('name', name, 'field', {_field_expr('name')}))"
    value_counts = (
        lines.where(is_one_of("kind", KINDS))
        .select("*", evaluate_once(record=strip_carriage_return("line")))
        .select("*", evaluate_once(fields=split_csv_line("record")))
        .selectExpr("kind", "line IS NOT NULL AS is_record", f"inline({cells_expr})")
        .groupBy("kind", "name", unquote_csv_field("field").alias("text"))
        .agg(*named_exprs(rows="count_if(is_record)"))
    )
    agg_exprs = named_exprs(
        rows="sum(rows)",
        filled="sum(IF(text != '', rows, 0))",
        distinct_values="count_if(text != '')",
    )
    view_name = F.create_map(
        *(F.lit(item) for pair in VIEW_NAMES.items() for item in pair)
    )[F.col("kind")]
    return (
        value_counts.groupBy("kind", "name")
        .agg(*agg_exprs)
        .withColumns(
            {
                "table_name": view_name,
                "records": F.expr("max(rows) OVER (PARTITION BY kind)"),
            }
        )
        .where("name IS NOT NULL")
        .selectExpr(
            "table_name", "name AS column_name", "records", "filled", "distinct_values"
        )
    )


def _parse_export_lines(lines: DataFrame) -> DataFrame:
    """Parse records and flag malformed ones. Records with an empty field, such as text-only notes, are dropped."""
    required_columns = f"array_compact(array({', '.join(SOURCE_COLUMNS.values())}))"
    is_missing_column = f"reason <=> 'missing_field' AND size(array_except({required_columns}, header)) > 0"
    return (
        convert_fields(
            _with_fields(lines.where(is_one_of("kind", KINDS)), SOURCE_COLUMNS)
        )
        .withColumn(
            "reason", F.expr(f"IF({is_missing_column}, 'missing_column', reason)")
        )
        .where("reason IS DISTINCT FROM 'missing_field'")
        .drop("header")
    )


def parse_export_records(lines: DataFrame) -> DataFrame:
    """Return the complete, valid records from all three exports with their ``kind``. Intended for single-pass use."""
    return select_valid_records(_parse_export_lines(lines))


def load_exports(
    lines: DataFrame, strict: bool = False, quarantine: str | None = None
) -> Records:
    """Register the exports as temp views and parse them once into three typed DataFrames.

    A record is malformed if its timestamp or value cannot be parsed, or if its file's header lacks a required column.
    Malformed records are quarantined, by default in the shared directory, and their count and location are logged.
    With ``strict``, any malformed record raises :class:`wardlens.sources.fields.MalformedRecordError`.
    """
    register_exports(lines)
    valid_df, rejected_df = materialize_converted(_parse_export_lines(lines))
    quarantine_rejects(
        rejected_df.select("kind", "reason", "file_path", "line"), strict, quarantine
    )
    return Records.from_stacked(valid_df)
