"""Out-of-sample evaluation of risk models: hold-out validation, cross-validation and grid search.

Examples have ``patient_id``, ``label`` and a ``features`` vector. They are read many times, so materialize them.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import product

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.sampling import uniform
from wardlens.models.reduction import fit_reduction
from wardlens.models.risk import RiskModel, fit_risk_model
from wardlens.models.svm import fit_svm
from wardlens.operators.evaluation import compute_auc
from wardlens.operators.vectors import vectors_to_arrays
from wardlens.rules import ModelSettings
from wardlens.runtime import (
    collect_bounded,
    materialize,
    run_concurrently,
    create_small_dataframe,
)

GRID_SCHEMA = "components int, regularization double, patients bigint, test_patients bigint, auc double, best boolean"


@dataclass(frozen=True)
class HoldOutResult:
    """A fitted ``model``, every patient's ``split`` and ``score``, and the test ``auc`` (None if a class is absent)."""

    model: RiskModel
    scores: DataFrame
    auc: float | None

    def report(self) -> DataFrame:
        """Return the scores with ``auc`` added as a constant column."""
        return self.scores.withColumn("auc", F.lit(self.auc).cast("double"))


def with_split(patients: DataFrame, settings: ModelSettings) -> DataFrame:
    """Add a train/test ``split`` that is deterministic in the seed and patient id, whether numeric or string."""
    random_value = uniform("split", settings.seed, "string(patient_id)")
    return patients.withColumn(
        "split", F.when(random_value < settings.train_share, "train").otherwise("test")
    )


def with_fold(patients: DataFrame, num_folds: int, seed: int) -> DataFrame:
    """Add ``fold``, assigned uniformly from 1 to ``num_folds``."""
    return patients.withColumn(
        "fold",
        (uniform("fold", seed, "string(patient_id)") * num_folds).cast("int") + 1,
    )


def score_by_variant(
    examples: DataFrame, variant_col: str, models: Mapping[int, RiskModel]
) -> DataFrame:
    """Score each example with the model keyed by its value in ``variant_col``."""
    margins = (
        F.when(F.expr(f"{variant_col} = {key}"), model.margin())
        for key, model in models.items()
    )
    return (
        vectors_to_arrays(examples)
        .withColumn("score", F.coalesce(*margins))
        .drop("point")
    )


def compute_auc_by_variant(
    scores: DataFrame, variant_col: str, num_variants: int
) -> dict[int, float | None]:
    """Compute the ROC AUC for each value of the low-cardinality column ``variant_col`` in a single job."""
    return {
        row[variant_col]: row.auc
        for row in collect_bounded(
            compute_auc(scores, [variant_col]), num_variants, "variants"
        )
    }


def compare_models(
    examples: DataFrame, models: Sequence[RiskModel]
) -> list[float | None]:
    """Return the ROC AUC of each model on the same examples."""
    margins = F.posexplode(F.array(*(model.margin() for model in models))).alias(
        "model", "score"
    )
    auc_by_model = compute_auc_by_variant(
        vectors_to_arrays(examples).select("label", margins), "model", len(models)
    )
    return [auc_by_model.get(index) for index in range(len(models))]


def evaluate_holdout(
    examples: DataFrame,
    names: Sequence[str],
    settings: ModelSettings,
    fit_on_training_only: bool = True,
    carry: Sequence[str] = (),
) -> HoldOutResult:
    """Fit on the train split, score all patients, and compute the ROC AUC on the test split.

    If ``fit_on_training_only`` is false, the scaler and PCA are fitted on all patients, including the test split.
    Columns in ``carry`` are passed through to the scores.
    """
    split_df = with_split(examples, settings)
    model = fit_risk_model(
        split_df.where("split = 'train'"),
        names,
        settings,
        None if fit_on_training_only else examples,
    )
    scores = model.score(split_df).select(
        "patient_id", "label", *carry, "split", "score"
    )
    return HoldOutResult(
        model, scores, compute_auc(scores.where("split = 'test'")).first().auc
    )


def cross_validate(
    examples: DataFrame,
    names: Sequence[str],
    settings: ModelSettings,
    num_folds: int = 5,
) -> DataFrame:
    """Return each patient's ``fold``, out-of-fold ``score`` and ``fold_auc``."""
    folds_df = with_fold(examples, num_folds, settings.seed)
    fold_ids = range(1, num_folds + 1)
    models = run_concurrently(
        examples.sparkSession,
        lambda fold: fit_risk_model(folds_df.where(f"fold != {fold}"), names, settings),
        fold_ids,
    )
    scores = score_by_variant(folds_df, "fold", dict(zip(fold_ids, models)))
    auc_by_fold = compute_auc_by_variant(scores, "fold", num_folds)
    fold_auc = F.element_at(
        F.lit([auc_by_fold.get(fold) for fold in fold_ids]).cast("array<double>"),
        F.col("fold"),
    )
    return scores.select(
        "patient_id", "label", "fold", "score", fold_auc.alias("fold_auc")
    )


def fit_grid(
    train_df: DataFrame, names: Sequence[str], grid: Sequence[ModelSettings]
) -> list[RiskModel]:
    """Fit one model per grid entry. A smaller PCA is a prefix of a larger one, so all models share one projection."""
    reduction = fit_reduction(train_df, max(settings.components for settings in grid))
    projected = materialize(
        vectors_to_arrays(reduction.transform(train_df)).select("label", "point")
    )

    def fit_model(settings: ModelSettings) -> RiskModel:
        top_components = array_to_vector(
            F.expr(f"slice(point, 1, {settings.components})")
        ).alias("features")
        return RiskModel.of(
            names,
            reduction,
            fit_svm(projected.select("label", top_components), settings).weights,
        )

    return run_concurrently(train_df.sparkSession, fit_model, grid)


def grid_search(
    examples: DataFrame,
    names: Sequence[str],
    settings: ModelSettings,
    components: Sequence[int],
    regularizations: Sequence[float],
) -> DataFrame:
    """Return the test ``auc`` of each hyperparameter combination on a shared split; null if there are too few features.

    ``best`` marks the highest AUC. Ties go to fewer components, and then to stronger regularization.
    """
    split_df = with_split(examples, settings)
    grid = [
        replace(settings, components=k, regularization=c)
        for k, c in product(components, regularizations)
    ]
    feasible_grid = [params for params in grid if params.components <= len(names)]
    aucs = {}
    if feasible_grid:
        models = fit_grid(split_df.where("split = 'train'"), names, feasible_grid)
        test_aucs = compare_models(split_df.where("split = 'test'"), models)
        aucs = {
            params: auc
            for params, auc in zip(feasible_grid, test_aucs)
            if auc is not None
        }

    best = max(
        aucs,
        key=lambda params: (aucs[params], -params.components, params.regularization),
        default=None,
    )
    counts = split_df.selectExpr("count(*)", "count_if(split = 'test')").first()
    rows = [
        (
            params.components,
            params.regularization,
            *counts,
            aucs.get(params),
            params == best,
        )
        for params in grid
    ]
    return create_small_dataframe(examples.sparkSession, rows, GRID_SCHEMA)
