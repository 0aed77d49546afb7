"""Document quality classifier: a factorisation machine fitted on a bounded labelled sample and applied to the corpus."""

from collections.abc import Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlens.llm.arrays import sizes_to_offsets, list_array, struct_array
from wardlens.llm.execution import store, make_text_udf, unique_column_name, utf8_bytes
from wardlens.llm.factorisation import (
    FactorisationMachine,
    FitSettings,
    SparseRows,
    fit_factorisation_machine,
)
from wardlens.llm.quality_features import NUM_FEATURES, featurise


def _metadata(expressions: Sequence[str]) -> Column:
    """Encode each SQL expression's value as a categorical string, treating null as its own category."""
    categories = (
        F.concat_ws("=", F.lit(expression), F.expr(expression).cast("string"))
        for expression in expressions
    )
    return F.array(*categories).cast("array<string>")


@dataclass(frozen=True)
class QualityModel:
    """A fitted, fixed-size factorisation machine and the SQL expressions for its metadata features."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add or overwrite the ``score`` column with the predicted probability of label 1.

        Each row is scored independently on its full text, without a shuffle. Null text is treated as empty.
        """
        return docs.withColumn("score", self._probability(docs.sparkSession))

    def keep(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        score_col = unique_column_name(docs, "score")
        return (
            docs.withColumn(score_col, self._probability(docs.sparkSession))
            .where(F.col(score_col) >= threshold)
            .drop(score_col)
        )

    def _probability(self, spark: SparkSession) -> Column:
        def predict_batch(texts: pa.Array, metadata: pa.Array) -> pa.Array:
            return pa.array(self.machine.probabilities(featurise(texts, metadata)))

        return make_text_udf(spark, predict_batch, "double")(
            utf8_bytes("text"), _metadata(self.metadata)
        )


def _sparse_features(texts: pa.Array, metadata: pa.Array) -> pa.Array:
    rows = featurise(texts, metadata)
    return struct_array(
        features=list_array(rows.features, rows.borders),
        values=list_array(rows.values, rows.borders),
    )


def _sample_training_examples(
    docs: DataFrame, labels: DataFrame, metadata: Sequence[str], max_examples: int
) -> pa.Table:
    """Collect labels and features for up to ``max_examples`` labelled ids, taking those with the lowest hashes."""
    mean_labels = (
        labels.where("label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("label").alias("label"))
    )
    matched_labels = mean_labels.join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = store(
        matched_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples),
        "training-ids",
    )
    texts = docs.select(
        "doc_id",
        utf8_bytes("text").alias("text"),
        _metadata(metadata).alias("metadata"),
    )
    features_udf = make_text_udf(
        docs.sparkSession,
        _sparse_features,
        "struct<features: array<int>, values: array<float>>",
    )
    featurised = texts.join(F.broadcast(sampled_labels), "doc_id").withColumn(
        "row", features_udf("text", "metadata")
    )
    deduplicated = featurised.groupBy("doc_id", "label").agg(F.max("row").alias("row"))
    return deduplicated.select("doc_id", "label", "row.*").toArrow().sort_by("doc_id")


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 16_384,
    settings: FitSettings = FitSettings(),
) -> QualityModel:
    """Fit a classifier for ``labels`` (a 0/1 ``label`` per ``doc_id``) on words, structure and ``metadata`` expressions.

    Training uses at most ``max_examples`` documents, sampled by id hash, so the cost of the fit does not grow with
    the corpus and the result does not depend on partitioning.

    Null labels, null ids and labels without a matching document are dropped. Multiple labels for an id are averaged,
    and multiple rows for an id are deduplicated to one example. With no training examples, every document scores 0.5.
    """
    examples = _sample_training_examples(docs, labels, metadata, max_examples)
    features, values = (
        examples[name].combine_chunks() for name in ("features", "values")
    )
    offsets = sizes_to_offsets(features.value_lengths().to_numpy())
    rows = SparseRows(
        features.flatten().to_numpy(), values.flatten().to_numpy(), offsets
    )
    return QualityModel(
        fit_factorisation_machine(
            rows, examples["label"].to_numpy(), NUM_FEATURES, settings
        ),
        tuple(metadata),
    )
