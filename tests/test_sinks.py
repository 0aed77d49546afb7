"""Tests for sinks: lossless round trips, atomic overwrites, interrupted writes and idempotency."""

import math
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support import (
    at,
    sort_rows,
    make_records,
    get_executed_plan,
    collect_sorted_rows,
)
from wardlens.operators import joins
from wardlens.operators.joins import Lookup
from wardlens.plans.extraction import cut_extracts
from wardlens.runtime import create_small_dataframe
from wardlens.sinks.batches import AppendTable, KeyedTable
from wardlens.sinks.concept_store import ConceptStore
from wardlens.sinks.extracts import find_extract, write_extracts
from wardlens.sinks.versions import VersionedFolder, read_table, write_table
from wardlens.sources.extracts import find_rejects, load_extract, load_extracts

KEY_VALUE_SCHEMA = "key bigint, value string"


def get_file_mtimes(folder: Path) -> dict[Path, int]:
    return {
        path: path.stat().st_mtime_ns for path in folder.rglob("*") if path.is_file()
    }


def test_versioned_write_is_atomic_and_retains_previous_files(spark, tmp_path):
    root = str(tmp_path)
    with pytest.raises(FileNotFoundError):
        read_table(spark, root)
    write_table(spark.range(1), root)
    first_version = VersionedFolder(spark, root).current()
    initial_mtimes = get_file_mtimes(tmp_path)

    def write_then_fail(path):
        spark.range(2).write.parquet(path)
        raise InterruptedError

    with pytest.raises(InterruptedError):
        VersionedFolder(spark, root).replace(write_then_fail)
    assert read_table(spark, root).count() == 1
    write_table(spark.range(3), root)
    assert read_table(spark, root).count() == 3
    assert VersionedFolder(spark, root).superseded() == [
        first_version,
        f"{root}/_published/{Path(first_version).name}",
    ]
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()


def test_extract_round_trips_valid_rows_and_merges_into_one_file(spark, tmp_path):
    dst_gap_ts = datetime(2101, 3, 13, 2, 30)
    valid_rows = [
        (1, " 051 ", dst_gap_ts, 0.1 + 0.2),
        (-2, "a\\b", at(), 1e-300),
        (3, "#é", at(), 2e22),
    ] * 2
    invalid_rows = [
        (4, code, at(), 1) for code in (None, "", "a,b", 'a"b', "a\n", "a\rb")
    ]
    invalid_rows += [
        (4, "6", None, 1),
        (4, "6", at(), math.nan),
        (4, "6", at(), math.inf),
    ]
    chart_df = make_records(
        spark, [*valid_rows, *invalid_rows, (5, "6", at(seconds=1.9), 1)]
    ).chart.repartition(3)
    output = write_extracts({"chart": chart_df}, str(tmp_path), merge=True)["chart"]

    expected = [
        (str(patient_id), *rest)
        for patient_id, *rest in [*valid_rows, (5, "6", at(seconds=1), 1.0)]
    ]
    assert collect_sorted_rows(
        load_extract(spark, "chart", output.folder)
    ) == sort_rows(expected)
    part_lines = [
        line
        for part_file in Path(output.folder).glob("*.csv")
        for line in part_file.read_text().splitlines()
    ]
    assert sorted(Path(output.merged_file).read_text().splitlines()) == sorted(
        part_lines
    )


def test_ids_are_written_verbatim(spark, tmp_path):
    diagnoses_df = create_small_dataframe(
        spark, [("#1", "042"), (" 07", "V58 ")], "patient_id string, code string"
    )
    output = write_extracts({"diagnosis": diagnoses_df}, str(tmp_path))["diagnosis"]
    assert collect_sorted_rows(
        load_extract(spark, "diagnosis", output.folder)
    ) == collect_sorted_rows(diagnoses_df)


def test_extraction_is_idempotent(spark, tmp_path):
    readings = [(1, "211", at(), 80), (1, "51006", at(), 20)]
    records = make_records(spark, readings, readings, [(1, "4280"), (1, "4019")])
    code_list_dfs = [
        create_small_dataframe(spark, [(code,)], "code string")
        for code in ("211", "51006")
    ]
    for merge in (True, False):
        paths = cut_extracts(records, *code_list_dfs, str(tmp_path), merge=merge)
        extracted_rows = collect_sorted_rows(
            load_extracts(spark, paths).stacked(), "kind", "code"
        )
        assert extracted_rows == [
            ("chart", "211"),
            ("diagnosis", "4280"),
            ("lab", "51006"),
        ]
    assert find_rejects(spark, paths).isEmpty()
    assert find_extract(spark, str(tmp_path), "lab") == (paths.lab, None)


def test_concept_store_overwrites_only_target_month_partitions(spark, tmp_path):
    def make_readings_df(*rows):
        rows = [
            (patient_id, concept, datetime(2101, month, 1))
            for patient_id, concept, month in rows
        ]
        return create_small_dataframe(
            spark, rows, "patient_id bigint, concept string, ts timestamp_ntz"
        )

    def read_stored_rows():
        return collect_sorted_rows(
            store.read().selectExpr("patient_id", "concept", "month(chart_month)")
        )

    store = ConceptStore(spark, str(tmp_path))
    store.write(
        make_readings_df((1, "HR", 1), (2, "HR", 2), (3, "042", 2), (4, "042", 3))
    )
    initial_mtimes = get_file_mtimes(tmp_path)
    for _ in range(2):
        store.write(
            make_readings_df((5, "HR", 2), (6, "HR", 3)), months=[date(2101, 2, 14)]
        )
        assert read_stored_rows() == [(1, "HR", 1), (4, "042", 3), (5, "HR", 2)]
    store.write(make_readings_df(), months=[date(2101, 1, 1)])
    assert read_stored_rows() == [(4, "042", 3), (5, "HR", 2)]
    assert initial_mtimes.items() <= get_file_mtimes(tmp_path).items()
    assert "PartitionFilters: [isnotnull(concept" in get_executed_plan(
        store.read().where("concept = 'HR'")
    )
    store.write(make_readings_df((7, "RR", 3), (8, "RR", 4)))
    assert read_stored_rows() == [(5, "HR", 2), (7, "RR", 3), (8, "RR", 4)]
    store.register("live_readings")
    assert collect_sorted_rows(
        spark.sql("SELECT patient_id FROM live_readings WHERE concept = 'RR'")
    ) == [(7,), (8,)]


def test_batches_are_appended_idempotently_and_compacted_in_tiers(spark, tmp_path):
    for batch_id in [0, 1, 1, 2, 3, 3, 4, 5, 6]:
        table = AppendTable(spark, str(tmp_path), ["key"], merge_every=2)
        table.append(
            batch_id,
            create_small_dataframe(
                spark, [(batch_id % 3, str(batch_id))], KEY_VALUE_SCHEMA
            ),
        )
        assert collect_sorted_rows(table.newest_rows(), "value") == [(str(batch_id),)]
    assert [version[:2] for version in table.folder.live()] == [(0, 3), (4, 5), (6, 6)]
    assert collect_sorted_rows(table.read(), "value") == [(str(i),) for i in range(7)]
    assert collect_sorted_rows(table.touched()) == [(0, "0"), (0, "3"), (0, "6")]


@pytest.mark.parametrize("pushdown_limit", [0, 100], ids=["joined", "pushed down"])
def test_upsert_inserts_updates_and_deletes(
    cluster_like, tmp_path, monkeypatch, pushdown_limit
):
    monkeypatch.setattr(joins, "PUSHDOWN_KEYS", pushdown_limit)
    table = KeyedTable(cluster_like, str(tmp_path), ["key"], merge_every=2)
    steps = [
        ([(1, "a"), (2, "a"), (3, "a")], [], {1: "a", 2: "a", 3: "a"}),
        ([(1, "b"), (4, "b")], [], {1: "b", 2: "a", 3: "a", 4: "b"}),
        ([(2, "c")], [2, 3], {1: "b", 2: "c", 4: "b"}),
        ([], [4], {1: "b", 2: "c"}),
        ([(3, "e")], [], {1: "b", 2: "c", 3: "e"}),
    ]
    for batch_id, (rows, keys_to_replace, expected) in enumerate(steps):
        key_lookup = Lookup.store(
            create_small_dataframe(
                cluster_like, [(key,) for key in keys_to_replace], "key bigint"
            )
        )
        table.upsert(
            batch_id,
            create_small_dataframe(cluster_like, rows, KEY_VALUE_SCHEMA),
            table.read(key_lookup) if keys_to_replace else None,
        )
        assert collect_sorted_rows(table.read(), "key", "value") == list(
            expected.items()
        )
