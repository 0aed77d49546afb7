import pytest
from pyspark.sql import functions as F

from tests.llm.plain import EDGE_CASE_DOCS, row_multiset, make_docs_df
from tests.llm.test_simhash import NEAR_DUPLICATES
from tests.support import get_executed_plan, session_settings
from wardlens.llm.execution import store
from wardlens.llm.places import lookup_decision, has_unique_row_addresses, row_address
from wardlens.llm.simhash import drop_near_duplicates

REPRESENTATIVE_DOCS = [EDGE_CASE_DOCS[i] for i in (0, 3, 4, 5, 7, 8, 10)] + [
    NEAR_DUPLICATES[3]
]


def with_row_address(df):
    return df.select("*", row_address(df).alias("place"))


def test_decision_lookup_is_independent_of_file_splits(spark, tmp_path):
    spark.range(0, 200_000, numPartitions=2).write.option(
        "parquet.block.size", 50_000
    ).parquet(f"{tmp_path}/rows")
    df = spark.read.parquet(f"{tmp_path}/rows").where("id % 10 != 1")
    addresses_df = store(with_row_address(df), "places")
    decisions_df = addresses_df.where("id % 7 = 0 AND id > 40000").selectExpr(
        "place", "-id AS decision"
    )
    assert has_unique_row_addresses(addresses_df)
    decision_col = lookup_decision(row_address(df), addresses_df, decisions_df)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "30k"}):
        actual = dict(df.select("id", decision_col).collect())
    assert actual == {
        i: -i if i % 7 == 0 and i > 40_000 else None
        for i in range(200_000)
        if i % 10 != 1
    }


def test_detects_duplicate_or_missing_row_addresses(spark, tmp_path):
    stored_df = store(spark.range(50), "numbers")
    stored_df.write.json(f"{tmp_path}/json")
    exploded_df = stored_df.withColumn("copy", F.explode(F.lit([1, 2])))
    for df in (
        exploded_df,
        stored_df.union(stored_df),
        spark.range(50),
        spark.read.json(f"{tmp_path}/json"),
    ):
        assert not has_unique_row_addresses(with_row_address(df))


def test_deduplicates_parquet_table_without_shuffling_text(cluster_like):
    conflicting_cols = ["place", "decision", "identity", "_metadata"]
    stored_df = store(
        make_docs_df(
            cluster_like, 2 * (EDGE_CASE_DOCS + NEAR_DUPLICATES), conflicting_cols
        ),
        "documents",
    )
    deduped_df = drop_near_duplicates(stored_df, in_place=True)
    assert deduped_df.columns == stored_df.columns
    assert row_multiset(deduped_df) == row_multiset(
        (*row, *["junk"] * len(conflicting_cols)) for row in REPRESENTATIVE_DOCS
    )
    assert "Exchange" not in get_executed_plan(deduped_df)


def test_deduplication_falls_back_to_join_without_unique_row_addresses(spark):
    stored_df = store(
        make_docs_df(spark, EDGE_CASE_DOCS + NEAR_DUPLICATES), "documents"
    )
    exploded_df = stored_df.withColumn("copy", F.explode(F.lit([1, 1])))
    assert row_multiset(
        drop_near_duplicates(exploded_df, in_place=True)
    ) == row_multiset((*row, 1) for row in REPRESENTATIVE_DOCS)
