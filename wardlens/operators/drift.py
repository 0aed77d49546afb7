"""Feature drift between a model's training population and newly scored patients."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import named_exprs
from wardlens.operators.ordering import with_running_counts
from wardlens.operators.vectors import PatientFeatures
from wardlens.records import union_all

DECIMALS = 6


def _compute_ks_statistics(feature_values: DataFrame) -> DataFrame:
    """Compute the exact two-sample Kolmogorov-Smirnov statistic per feature, spreading its values across tasks."""
    value_counts = (
        feature_values.where("value IS NOT NULL")
        .groupBy("feature", F.round("value", DECIMALS).alias("value"))
        .agg(*named_exprs(base="count_if(NOT is_new)", new="count_if(is_new)"))
    )
    cdf_diff = (
        "abs(try_divide(running_base, total_base) - try_divide(running_new, total_new))"
    )
    running_counts = with_running_counts(
        value_counts, ["value"], ["base", "new"], ["feature"]
    )
    return running_counts.groupBy("feature").agg(
        *named_exprs(distance=f"max({cdf_diff})")
    )


def compute_feature_drift(base: PatientFeatures, new: PatientFeatures) -> DataFrame:
    """Compute drift metrics per ``feature`` present in either input. Both are read twice, so materialize them first.

    ``base_patients`` and ``new_patients`` count the patients with the feature; ``base_share`` and ``new_share`` are
    the corresponding fractions. ``mean_shift`` is the change in mean in baseline standard deviations, with missing
    values imputed as 0 to match the model input. ``distance`` is the Kolmogorov-Smirnov statistic of the non-null
    values. Undefined metrics are null.
    """
    feature_names = sorted({*base.names, *new.names})
    feature_values = union_all(
        features.aligned(feature_names)
        .cells()
        .selectExpr("feature", "value", f"{is_new} AS is_new")
        for features, is_new in ((base, False), (new, True))
    )
    base_filter = "FILTER (WHERE NOT is_new)"
    new_filter = "FILTER (WHERE is_new)"
    shift = f"try_divide(avg(seen) {new_filter} - avg(seen) {base_filter}, stddev_samp(seen) {base_filter})"
    metrics = named_exprs(
        base_patients=f"count(value) {base_filter}",
        new_patients=f"count(value) {new_filter}",
        base_share=f"avg(double(value IS NOT NULL)) {base_filter}",
        new_share=f"avg(double(value IS NOT NULL)) {new_filter}",
        mean_shift=f"IF(min(seen) {base_filter} < max(seen) {base_filter}, {shift}, NULL)",
    )
    summaries = (
        feature_values.selectExpr("*", "coalesce(value, 0D) AS seen")
        .groupBy("feature")
        .agg(*metrics)
    )
    return summaries.join(_compute_ks_statistics(feature_values), "feature")
