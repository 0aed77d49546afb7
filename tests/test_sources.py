"""Tests for reading text files from disk. All records and malformed lines are synthetic."""

import gzip
import re
from collections import Counter
from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import assert_same_table, collect_sorted_rows, session_settings
from wardlens.operators.audits import profile_text_columns
from wardlens.queries import loading, studies
from wardlens.records import KINDS
from wardlens.runtime import create_small_dataframe
from wardlens.sinks.versions import read_table
from wardlens.sources import exports
from wardlens.sources.code_lists import read_code_list
from wardlens.sources.exports import (
    default_table_name,
    load_exports,
    read_export_lines,
    register_csv,
)
from wardlens.sources.extracts import (
    ExtractPaths,
    find_rejects,
    load_extract,
    load_extracts,
)
from wardlens.sources.fields import MalformedRecordError

TIME = "2101-03-13 02:30:00"
TINY_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "4000",
    "spark.sql.files.openCostInBytes": "1",
}


def write(path: Path, text: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(text.encode())
    return str(path)


def write_test_extracts(folder: Path, chart_text: str) -> ExtractPaths:
    code_lists = {"chart_codes": "211\r\n", "lab_codes": "51006"}
    file_contents = {
        "chart": chart_text,
        "lab": f"1,51006,{TIME},20",
        "diagnosis": "1,042\r\n",
        **code_lists,
    }
    return ExtractPaths(
        *(write(folder / f"{name}.csv", text) for name, text in file_contents.items())
    )


def test_read_code_list_strips_only_line_endings(spark, tmp_path):
    path = write(tmp_path / "codes.csv", "6\r\n051\n\r\n\n 7 \r\nV58")
    assert collect_sorted_rows(read_code_list(spark, path, "chart")) == [
        (" 7 ",),
        ("051",),
        ("6",),
        ("V58",),
    ]


def test_numbers_and_timestamps_are_parsed_strictly(spark, tmp_path):
    valid_values = {"7": 7, "-.5": -0.5, "+1.2E3": 1200, " 8. ": 8, "1e-999": 0}
    bad_values = [
        "NaN",
        "Infinity",
        "1e999",
        "120/80",
        "８",
        "1d",
        "0x10",
        ".",
        "1 2",
        " ",
        "\t1",
        "1_0",
    ]
    bad_times = [
        "2101-02-29 00:00:00",
        "2101-01-01 24:00:00",
        "2101-01-01 00:00:60",
        "2101-1-1 0:00:00",
        f"{TIME}.5",
    ]
    lines = [f"1,211,{TIME},{text}" for text in [*valid_values, *bad_values]] + [
        f"1,211,{text},x" for text in bad_times
    ]
    paths = write_test_extracts(tmp_path, "\n".join(lines))
    loaded_rows = collect_sorted_rows(load_extracts(spark, paths).chart, "ts", "value")
    assert loaded_rows == [
        (datetime.fromisoformat(TIME), value) for value in sorted(valid_values.values())
    ]
    reasons = [
        reason
        for _, reason in collect_sorted_rows(
            find_rejects(spark, paths), "line_id", "reason"
        )
    ]
    assert reasons == ["bad_value"] * len(bad_values) + ["bad_time"] * len(bad_times)


def test_rejects_keep_line_numbers_across_input_splits(spark, tmp_path):
    lines = [
        f"1,211,{TIME},{'oops' if line_id % 333 == 0 else line_id}"
        for line_id in range(1, 1001)
    ]
    lines[4] = ""
    paths = write_test_extracts(tmp_path, "\r\n".join(lines))
    with session_settings(spark, TINY_SPLIT_SETTINGS):
        load_extracts(spark, paths, quarantine=str(tmp_path / "quarantine"))
    rejects_df = read_table(spark, str(tmp_path / "quarantine"))
    assert collect_sorted_rows(rejects_df, "line_id", "line") == [
        (line_id, f"1,211,{TIME},oops\r") for line_id in (333, 666, 999)
    ]
    assert rejects_df.first().file_path.endswith("/chart.csv")


def test_strict_load_raises_only_for_malformed_lines_with_allow_listed_codes(
    spark, tmp_path
):
    unlisted_paths = write_test_extracts(
        tmp_path / "unlisted", f"1,999,never,none\n1,,x\n\n1,211,{TIME},80\n"
    )
    assert (
        load_extracts(spark, unlisted_paths, strict=True)
        .chart.where("value < 90")
        .count()
        == 1
    )
    with pytest.raises(MalformedRecordError, match="reason='bad_value', line_id=2"):
        load_extracts(
            spark,
            write_test_extracts(
                tmp_path / "listed", f"1,211,{TIME},80\n1,211,{TIME},x\n"
            ),
            strict=True,
        )


def test_gzipped_extract_matches_parquet_source(spark, ward_dir, tmp_path):
    table_paths = ExtractPaths.of_tables(ward_dir)
    text = "\n".join(
        line or "" for line in pq.read_table(table_paths.chart)["line"].to_pylist()
    )
    (tmp_path / "chart.csv.gz").write_bytes(gzip.compress(text.encode()))
    gzip_df = load_extract(
        spark, "chart", str(tmp_path / "chart.csv.gz"), table_paths.chart_codes
    )
    assert_same_table(
        gzip_df.toArrow(), loading.load_chart_extract(spark, ward_dir).toArrow()
    )


@pytest.mark.parametrize("header_bytes", [0, 2**20], ids=["joined", "broadcast"])
def test_split_export_files_match_parquet_source(
    spark, ward_dir, tmp_path, monkeypatch, header_bytes
):
    monkeypatch.setattr(exports, "BROADCAST_HEADER_BYTES", header_bytes)
    for export_file in pq.read_table(f"{ward_dir}/export_files.parquet").to_pylist():
        write(tmp_path / export_file["file_path"], export_file["csv_text"] or "")
    with session_settings(
        spark, {**TINY_SPLIT_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        records = (
            load_exports(
                read_export_lines(spark, *(str(tmp_path / kind) for kind in KINDS))
            )
            .stacked()
            .toArrow()
        )
        profile = collect_sorted_rows(profile_text_columns(spark.table("Diagnostics")))
    assert_same_table(records, loading.raw_export_load(spark, ward_dir).toArrow())
    expected_profile_df = loading.csv_as_table(spark, ward_dir).where(
        "table_name = 'Diagnostics'"
    )
    assert profile == collect_sorted_rows(expected_profile_df.drop("table_name"))


def test_large_csv_text_is_parsed_across_partitions(spark):
    large_csv = "ICD9_CODE,SUBJECT_ID\n" + "".join(
        f"4280,{patient_id}\n" for patient_id in range(120_000)
    )
    file_rows = [
        ("diagnosis", "a.csv", text)
        for text in (large_csv, "SUBJECT_ID,ICD9_CODE\n-1,4280", "", None)
    ]
    lines_df = exports.split_csv_texts(
        create_small_dataframe(
            spark, file_rows, "kind string, file_path string, csv_text string"
        )
    )
    records = (
        exports.parse_export_records(lines_df)
        .selectExpr("int(patient_id)", "spark_partition_id() AS task")
        .toArrow()
    )
    assert sorted(records["patient_id"].to_pylist()) == list(range(-1, 120_000))
    assert max(Counter(records["task"].to_pylist()).values()) < 120_000 / 3


def test_register_csv_unions_files_with_different_headers(spark, tmp_path):
    write(
        tmp_path / "visits" / "a.csv",
        '\ufeff"ID",NOTE\r\n042,"a ""b"", c"\r\n\r\n"ID",NOTE\r\n7\r\n',
    )
    write(tmp_path / "visits" / "b.csv", '\nWARD,ID\n,8,extra\n5" tube,9')
    register_csv(spark, str(tmp_path / "visits"))
    assert collect_sorted_rows(spark.sql("SELECT ID, NOTE, WARD FROM visits")) == [
        ("042", 'a "b", c', ""),
        ("7", "", ""),
        ("8", "", ""),
        ("9", "", '5" tube'),
        ("ID", "NOTE", ""),
    ]
    register_csv(spark, str(tmp_path / "visits" / "b.csv"), "chosen")
    assert spark.table("chosen").columns == ["WARD", "ID"]


@pytest.mark.parametrize(
    ("path", "name"),
    [
        ("dir/LAB.csv", "LAB"),
        ("dir/my-file.csv", "file"),
        ("dir/x.tsv", "tsv"),
        ("dir/*", "dir/*"),
    ],
)
def test_default_table_names(path, name):
    assert default_table_name(path) == name


def test_load_exports_drops_incomplete_rows_and_quarantines_malformed_rows(
    spark, tmp_path
):
    header = "SUBJECT_ID,ITEMID,CHARTTIME,VALUENUM\n"
    clean_path = write(
        tmp_path / "clean.csv",
        f'{header}1,211,{TIME},80\n1,211,{TIME},""\n1,,{TIME},80\n',
    )
    malformed_path = write(tmp_path / "damaged.csv", f"{header}1,211,yesterday,80\n")
    diagnoses_path = write(
        tmp_path / "diagnoses.csv", "ICD9_CODE,SUBJECT_ID\n042,1\n,2\n"
    )
    records = load_exports(
        read_export_lines(spark, clean_path, clean_path, diagnoses_path), strict=True
    )
    assert (
        records.chart.count(),
        records.labs.count(),
        collect_sorted_rows(records.diagnoses),
    ) == (1, 1, [("1", "042")])
    with pytest.raises(MalformedRecordError, match="yesterday"):
        load_exports(
            read_export_lines(spark, clean_path, malformed_path, diagnoses_path),
            True,
            str(tmp_path / "quarantine"),
        )
    assert collect_sorted_rows(
        read_table(spark, str(tmp_path / "quarantine")), "kind", "reason"
    ) == [("lab", "bad_time")]


@pytest.mark.parametrize(
    "query",
    [
        studies.shock_risk_study,
        studies.extracts_to_patient_vectors,
        loading.raw_export_load,
    ],
)
def test_rejects_are_quarantined_and_logged_by_default(spark, ward_dir, caplog, query):
    query(spark, ward_dir)
    reject_count, quarantine_path = re.search(
        r"Set aside (\d+) malformed lines in (\S+)", caplog.text
    ).groups()
    rejects_df = spark.read.parquet(quarantine_path)
    assert (
        rejects_df.where("line != '' AND reason IS NOT NULL").count()
        == int(reject_count)
        > 0
    )
    if "line_id" in rejects_df.columns:
        expected_df = loading.extract_rejects(spark, ward_dir)
        assert collect_sorted_rows(
            rejects_df, *expected_df.columns
        ) == collect_sorted_rows(expected_df)


def test_load_extract_detects_format_from_content_and_rejects_mismatches(
    spark, tmp_path
):
    table_path = str(tmp_path / "diagnosis lines")
    create_small_dataframe(
        spark, [(1, "7,4280")], "line_id bigint, line string"
    ).write.parquet(table_path)
    assert collect_sorted_rows(load_extract(spark, "diagnosis", table_path)) == [
        ("7", "4280")
    ]
    assert collect_sorted_rows(
        load_extract(spark, "diagnosis", write(tmp_path / "text", "PAR1,4280"))
    ) == [("PAR1", "4280")]
    with pytest.raises(ValueError, match="should hold text files"):
        load_extract(spark, "diagnosis", table_path, file_format="text")
    with pytest.raises(ValueError, match="should hold parquet files"):
        load_extract(spark, "diagnosis", write(tmp_path / "misnamed.parquet", "7,4280"))
    spark.range(1).write.parquet(str(tmp_path / "other"))
    with pytest.raises(ValueError, match="lacks the columns line_id, line"):
        load_extract(spark, "diagnosis", str(tmp_path / "other"))


@pytest.fixture(params=["file", "table"])
def diagnosis_export(request, spark, tmp_path):
    """Return a function that reads a diagnosis export into lines via a CSV file or a table's text column."""

    def read_lines(text):
        if request.param == "file":
            return exports.read_csv_lines(
                spark, write(tmp_path / "a.csv", text)
            ).selectExpr("'diagnosis' AS kind", "*")
        files_df = create_small_dataframe(
            spark,
            [("diagnosis", "a.csv", text)],
            "kind string, file_path string, csv_text string",
        )
        return exports.split_csv_texts(files_df)

    return read_lines


def test_byte_order_mark_is_stripped_from_header(diagnosis_export):
    records = load_exports(
        diagnosis_export("\ufeffSUBJECT_ID,ICD9_CODE\r\n1,042"), strict=True
    )
    assert collect_sorted_rows(records.diagnoses) == [("1", "042")]


def test_strict_load_raises_on_missing_required_column(diagnosis_export):
    with pytest.raises(
        MalformedRecordError, match=r"reason='missing_column', file_path='.*a\.csv'"
    ):
        load_exports(diagnosis_export("PATIENT,ICD9_CODE\n1,042"), strict=True)
