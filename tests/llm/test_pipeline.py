import pytest

import corpus_pipeline
from tests.llm.plain import (
    EDGE_CASE_DOCS,
    row_multiset,
    contamination_rows,
    make_docs_df,
    simhash_rows,
    read_table_rows,
)
from tests.llm.test_packing import validated_sequence_lengths, expected_chunks
from tests.support import stop_before_publishing
from wardlens.llm.execution import store
from wardlens.runtime import create_small_dataframe


def collect_stage_results(spark, folder, monkeypatch):
    """Run the full pipeline and return each stage's output rows, keyed by stage name."""
    results = {}

    def store_and_collect(df, name):
        stored_df = store(df, name)
        results[name] = stored_df.collect()
        return stored_df

    monkeypatch.setattr(corpus_pipeline, "store", store_and_collect)
    assert row_multiset(corpus_pipeline.run(spark, folder)) == row_multiset(
        results["packing"]
    )
    return results


def id_text_pairs(rows):
    return [(row.doc_id, row.text) for row in rows]


def write_input_tables(spark, folder, docs):
    docs_df = make_docs_df(
        spark, docs, ["score", "identity", "findings", "n_pseudonyms"]
    )
    docs_df.selectExpr("*", "length(text) AS n_chars").write.parquet(
        f"{folder}/documents.parquet"
    )
    create_small_dataframe(spark, [], "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_small_dataframe(
        spark, [(1, "one")], "item_id bigint, text string"
    ).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_processes_full_output_of_previous_stage(
    spark, sample_dir, monkeypatch
):
    filtered, deduped, decontaminated, pseudonymised, packed = collect_stage_results(
        spark, sample_dir, monkeypatch
    ).values()
    documents = read_table_rows(
        sample_dir, "documents", "doc_id", "text", "lang", "source", "n_chars"
    )
    assert (
        row_multiset(decontaminated)
        < row_multiset(deduped)
        < row_multiset(filtered)
        < row_multiset(documents)
    )

    labels = read_table_rows(sample_dir, "labels", "doc_id", "quality")
    retained_ids = {row.doc_id for row in filtered}
    assert sum(
        (doc_id in retained_ids) == quality for doc_id, quality in labels
    ) >= 0.98 * len(labels)
    assert {row.doc_id for row in deduped} == {
        group_id for _, _, group_id in simhash_rows(id_text_pairs(filtered))
    }
    findings = contamination_rows(
        id_text_pairs(deduped),
        read_table_rows(sample_dir, "benchmark", "item_id", "text"),
    )
    assert {row.doc_id for row in decontaminated} == {
        doc_id for doc_id, *_, contaminated in findings if not contaminated
    }

    before, after = (
        row_multiset((row.doc_id, len(row.text), *row[2:]) for row in rows)
        for rows in (decontaminated, pseudonymised)
    )
    assert before == after
    unchanged = set(id_text_pairs(pseudonymised)) & set(id_text_pairs(decontaminated))
    assert len(unchanged) > 0.8 * len(decontaminated) and not any(
        "@" in text for _, text in unchanged
    )
    assert row_multiset(row[:5] for row in packed) == row_multiset(
        expected_chunks(id_text_pairs(pseudonymised), 4096)
    )
    validated_sequence_lengths(
        ((row.sequence_id, row.offset, row.length) for row in packed), 4096
    )


def test_handles_edge_cases_and_preserves_conflicting_columns(
    spark, tmp_path, monkeypatch
):
    results = collect_stage_results(
        spark, write_input_tables(spark, tmp_path, EDGE_CASE_DOCS), monkeypatch
    )
    expected_docs = [EDGE_CASE_DOCS[i] for i in (0, 4, 5, 7, 8, 10)]
    assert row_multiset(row[:6] for row in results["pseudonyms"]) == row_multiset(
        (*row, *["junk"] * 4) for row in expected_docs
    )
    assert row_multiset(row[:5] for row in results["packing"]) == row_multiset(
        expected_chunks(expected_docs, 4096)
    )


def test_interrupted_run_resumes_at_first_incomplete_stage(
    spark, tmp_path, monkeypatch, capsys
):
    def track_stage(name, stage):
        return name, lambda *args: started_stages.append(name) or stage(*args)

    started_stages = []
    dirs = [write_input_tables(spark, tmp_path, EDGE_CASE_DOCS), str(tmp_path / "work")]
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [track_stage(*stage) for stage in corpus_pipeline.STAGES],
    )
    with stop_before_publishing("decontamination", 0), pytest.raises(InterruptedError):
        corpus_pipeline.main(dirs)
    corpus_pipeline.main(dirs)
    assert "pseudonyms: 6 rows" in capsys.readouterr().out
    chunks = corpus_pipeline.run_with_checkpoints(spark, *dirs).collect()
    assert row_multiset(row[:5] for row in chunks) == row_multiset(
        expected_chunks([EDGE_CASE_DOCS[i] for i in (0, 4, 5, 7, 8, 10)], 4096)
    )
    assert started_stages == [
        "quality",
        "near_duplicates",
        "decontamination",
        "decontamination",
        "pseudonyms",
        "packing",
    ]


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, tmp_path, [])).collect()
        == []
    )
