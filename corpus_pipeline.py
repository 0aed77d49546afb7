"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, pseudonymise and pack.

Each stage consumes the output of the previous one, and all but the last preserve the input schema. Null text is
treated as empty, and every stage accepts an empty table.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm import queries
from wardlens.llm.decontamination import drop_contaminated
from wardlens.llm.execution import store
from wardlens.llm.pseudonyms import pseudonymise_column
from wardlens.llm.simhash import drop_near_duplicates
from wardlens.session import get_session
from wardlens.sinks.versions import VersionedFolder, read_table, write_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below the quality threshold. If no document is labelled, all are kept."""
    return queries.train_quality_model(docs, sf_dir).keep(
        docs, queries.QUALITY_THRESHOLD
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the smallest id per group."""
    return drop_near_duplicates(
        docs, queries.SHINGLE_WORDS, queries.MAX_DIFFERING_BITS, in_place=True
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop rows with at least 5% benchmark overlap. Rows with no words are kept."""
    benchmark = queries.read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(
        docs, benchmark, queries.WINDOW_WORDS, queries.CONTAMINATED_PERCENT
    )


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pseudonymise PII in the text column. Nulls and text lengths are preserved, so ``n_chars`` remains valid."""
    return docs.withColumn(
        "text", pseudonymise_column(F.col("text"), queries.get_pseudonym_key(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Empty text yields only the EOS token."""
    return queries.pack_for_training(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("pseudonyms", hide_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, writing each output as Parquet to the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir), name)
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage under ``work_dir`` so that an interrupted job can resume.

    The run resumes at the first stage without a complete checkpoint. Use a new ``work_dir`` if the inputs change.
    """
    docs = queries.read_table(spark, sf_dir, "documents")
    skip_stage = True
    for name, stage in STAGES:
        stage_dir = f"{work_dir}/{name}"
        skip_stage = skip_stage and bool(VersionedFolder(spark, stage_dir).published)
        docs = (
            read_table(spark, stage_dir)
            if skip_stage
            else write_table(stage(spark, docs, sf_dir), stage_dir)
        )
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder of the tables documents, labels and benchmark"
    )
    parser.add_argument(
        "work_dir",
        help="the folder for each stage's result; finished stages are not repeated",
    )
    parser.add_argument(
        "--master", help="the Spark master, unless spark-submit sets it"
    )
    args = parser.parse_args(argv)
    spark = get_session(args.master)
    run_with_checkpoints(spark, args.data_dir, args.work_dir)
    for name, _ in STAGES:
        path = VersionedFolder(spark, f"{args.work_dir}/{name}").current()
        print(f"{name}: {spark.read.parquet(path).count()} rows in {path}")


if __name__ == "__main__":
    main()
