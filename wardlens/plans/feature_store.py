"""A persisted feature table, updated incrementally from deliveries of new and late-arriving records."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wardlens.functions.times import interval_index
from wardlens.plans.history import FeatureHistory, select_history_rows
from wardlens.records import Records
from wardlens.rules import ORIGINAL, StudyRules
from wardlens.sinks.batches import KeyedTable


def split_deliveries(entries: Records, cutoffs: Sequence[datetime]) -> list[Records]:
    """Split entries by ``stored_at`` at the ascending ``cutoffs``. Null timestamps go in the first delivery."""
    delivery_index = interval_index("stored_at", cutoffs)
    return [
        Records(*(df.where(delivery_index == index) for df in entries))
        for index in range(len(cutoffs) + 1)
    ]


class FeatureStore:
    """Features for all records delivered so far, computed under one set of rules.

    A single late row may shift a patient's whole observation window, so features cannot be updated from the new
    rows alone. The store therefore keeps a history, and each delivery rereads only the days in its patients'
    windows. A patient's features are stored in one row, so one upsert inserts, updates and deletes features at once.
    A delivery counts as applied once its features are published; if interrupted before then, it is applied again.
    """

    def __init__(
        self, spark: SparkSession, root: str, rules: StudyRules = ORIGINAL
    ) -> None:
        self.rules = rules
        self.history = FeatureHistory(spark, root, rules)
        self.features = KeyedTable(spark, f"{root}/features", ["patient_id"])

    @property
    def applied(self) -> range:
        """The IDs of the fully applied deliveries."""
        return range(1, self.features.last_batch + 1)

    def apply(self, delivery_id: int, entries: Records) -> None:
        """Apply the next delivery. IDs must be consecutive from 1, and reapplying an earlier delivery is a no-op."""
        if delivery_id in self.applied:
            return
        if delivery_id != len(self.applied) + 1:
            raise ValueError(
                f"expected delivery {len(self.applied) + 1}, not {delivery_id}"
            )

        self.history.append(delivery_id, select_history_rows(entries, self.rules))
        summaries = self.history.touched()
        cohort = self.history.cohort(summaries)
        features = self.history.features(summaries, cohort).by_name()
        self.features.upsert(
            delivery_id,
            cohort.rows.select("patient_id").join(features, "patient_id", "left"),
        )

    def read(self) -> DataFrame:
        """Return ``patient_id``, ``feature``, ``value`` and the ``last_delivery`` with a grouped record for the patient."""
        return self.features.read().selectExpr(
            "patient_id",
            "explode(feature_map) AS (feature, value)",
            "int(batch_id) AS last_delivery",
        )
