"""Streaming inference that keeps each patient's risk score up to date using a saved model."""

from pyspark.sql import DataFrame, SparkSession

from wardlens.models.saved import SavedModel
from wardlens.plans.history import LatestHistory, select_history_rows
from wardlens.records import Records
from wardlens.streaming.job import UpsertJob


class RiskScores(UpsertJob):
    """Scores each patient as of their latest reading, using the model loaded from ``model_dir`` at initialization.

    Diagnoses and lab results are tracked as running sums, so each batch stores and rereads only the chart readings
    in its patients' latest lookback window.
    """

    keys = ("patient_id",)

    def __init__(self, spark: SparkSession, root: str, model_dir: str) -> None:
        saved_model = SavedModel.load(spark, model_dir)
        super().__init__(spark, root, saved_model.rules)
        self.model = saved_model.model
        self.history = LatestHistory(spark, root, saved_model.rules)

    def prepare(
        self, chart_df: DataFrame, labs_df: DataFrame, diagnoses_df: DataFrame
    ) -> DataFrame:
        return select_history_rows(Records(chart_df, labs_df, diagnoses_df), self.rules)

    def apply_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.history.append(batch_id, batch_df)
        scores_df = self.model.score_by_name(
            self.history.latest_features().counted("features_present")
        )
        updates_df = scores_df.selectExpr(
            "patient_id", "index_ts AS as_of_ts", "features_present", "score"
        )
        self.result.upsert(batch_id, updates_df)
