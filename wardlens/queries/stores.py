"""Materialized tables that downstream studies read instead of the raw records."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.operators.features import get_last_known_values
from wardlens.plans.feature_store import FeatureStore, split_deliveries
from wardlens.plans.study import run_study_on_long_features
from wardlens.queries._inputs import (
    DELIVERY_CUTOFFS,
    load_all_readings,
    rename_to_subject_id,
    load_records_and_cohort,
)
from wardlens.rules import ORIGINAL
from wardlens.runtime import resolve_output_dir
from wardlens.sinks.concept_store import ConceptStore
from wardlens.sources.tables import read_source_records


def _build_incremental_store(
    spark: SparkSession, data_dir: str, output: str | None
) -> FeatureStore:
    store = FeatureStore(spark, resolve_output_dir(spark, output, "feature-store"))
    for delivery_id, delivery in enumerate(
        split_deliveries(read_source_records(spark, data_dir), DELIVERY_CUTOFFS),
        start=1,
    ):
        store.apply(delivery_id, delivery)
    return store


def concept_store_write(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write all grouped readings partitioned by concept and month, and return a summary of each partition."""
    store = ConceptStore(spark, resolve_output_dir(spark, output, "concept-store"))
    store.write(load_all_readings(spark, data_dir).drop("stored_at"))
    return store.summary()


def feature_store_refresh(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the feature store in three incremental deliveries, split by storage time, and return its contents."""
    return rename_to_subject_id(
        _build_incremental_store(spark, data_dir, output).read()
    )


def feature_store_to_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train and evaluate on the feature store, excluding label-leaking codes and adding each concept's last value."""
    features_df = _build_incremental_store(spark, data_dir, output).read()
    grouped, cohort = load_records_and_cohort(spark, data_dir)
    feature_tables = [
        features_df.where(
            ~features_df["feature"].isin(ORIGINAL.outcome_code, ORIGINAL.precursor_code)
        ),
        get_last_known_values(grouped.readings, cohort).selectExpr(
            "patient_id", "'last_' || concept AS feature", "value"
        ),
    ]
    result = run_study_on_long_features(feature_tables, cohort.rows)
    dimension_expr = f"{len(result.model.names)} AS dimension"
    return rename_to_subject_id(
        result.report(),
        "subject_id",
        "label",
        "features_present",
        dimension_expr,
        "split",
        "score",
        "auc",
    )
