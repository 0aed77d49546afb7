"""End-to-end CLI tests, from CSV exports to stored scores."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from wardlens.cli import main
from wardlens.queries.catalog import all_queries
from wardlens.records import KINDS
from wardlens.sinks.versions import read_table


def code_lists(data_dir):
    return [
        f"--{kind}-codes={data_dir}/code_lists.parquet" for kind in ("chart", "lab")
    ]


def test_extract_study_and_score(spark, sample_dir, tmp_path, capsys):
    for export_file in pq.read_table(f"{sample_dir}/export_files.parquet").to_pylist():
        (tmp_path / export_file["kind"]).mkdir(exist_ok=True)
        (tmp_path / export_file["kind"] / f"{export_file['file_id']}.csv").write_bytes(
            (export_file["csv_text"] or "").encode()
        )
    export_args = [f"--{kind}={tmp_path / kind}" for kind in KINDS]

    main(
        [
            "extract",
            *export_args,
            *code_lists(sample_dir),
            f"--output={tmp_path}/extracts",
        ]
    )
    common_args = [
        *capsys.readouterr().out.split(),
        *code_lists(sample_dir),
        "--strict",
        f"--model={tmp_path}/model",
    ]
    main(["study", *common_args, "--solver=descent"])
    assert capsys.readouterr().out.startswith("Test area under ROC: ")
    main(["score", *common_args, f"--output={tmp_path}/scores"])

    mean_score_by_label = dict(
        read_table(spark, f"{tmp_path}/scores").groupBy("label").avg("score").collect()
    )
    assert mean_score_by_label[1] > 0 > mean_score_by_label[0]


def test_strict_study_reports_malformed_line(spark, ward_dir):
    extract_args = [f"--{kind}={ward_dir}/{kind}_extract.parquet" for kind in KINDS]
    with pytest.raises(
        SystemExit, match="MalformedRecordError: kind='chart', reason='.*', line_id="
    ):
        main(["study", *extract_args, *code_lists(ward_dir), "--strict"])


def test_queries_are_listed_and_run_by_name(spark, sample_dir, tmp_path, capsys):
    main(["list"])
    assert "\ncohort_attrition: How many patients" in capsys.readouterr().out
    main(["query", "cohort_attrition", sample_dir, f"--output={tmp_path}/result"])
    assert spark.read.parquet(f"{tmp_path}/result").count() == 4


def test_every_query_is_documented():
    documented = re.findall(
        r"^\| `(\w+)`",
        (Path(__file__).parents[1] / "docs" / "queries.md").read_text(),
        re.M,
    )
    assert documented == list(all_queries())
