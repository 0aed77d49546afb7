"""Model persistence: save and load a folder with everything needed to score new records."""

import json
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import SparkSession

from wardlens.models.risk import RiskModel
from wardlens.rules import CodeGroup, StudyRules
from wardlens.sinks.files import read_text, write_text
from wardlens.sinks.versions import VersionedFolder

MODEL_FILE = "model.json"
ARRAY_FIELDS = ("means", "deviations", "loadings", "weights")
GROUP_FIELDS = ("chart_concepts", "lab_concepts", "diagnosis_groups")


def _deserialize_rules(fields: dict) -> StudyRules:
    groups = {
        key: tuple(
            CodeGroup(group["name"], tuple(group["codes"]), tuple(group["prefixes"]))
            for group in fields[key]
        )
        for key in GROUP_FIELDS
    }
    return StudyRules(**{**fields, **groups})


@dataclass(frozen=True)
class SavedModel:
    """A model bundled with the rules used to build its features, so that the two stay in sync."""

    model: RiskModel
    rules: StudyRules

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the model and rules to a single JSON file without loss of precision."""
        arrays = {name: getattr(self.model, name).tolist() for name in ARRAY_FIELDS}
        document = {"names": self.model.names, **arrays, "rules": asdict(self.rules)}
        write_text(spark, f"{folder}/{MODEL_FILE}", json.dumps(document, indent=1))

    def save(self, spark: SparkSession, root: str) -> None:
        """Save this model as the current version under ``root``. Earlier versions are retained."""
        VersionedFolder(spark, root).replace(lambda folder: self.write(spark, folder))

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "SavedModel":
        document = json.loads(read_text(spark, f"{folder}/{MODEL_FILE}"))
        arrays = {name: np.array(document[name], dtype=float) for name in ARRAY_FIELDS}
        return cls(
            RiskModel(tuple(document["names"]), **arrays),
            _deserialize_rules(document["rules"]),
        )

    @classmethod
    def load(cls, spark: SparkSession, root: str) -> "SavedModel":
        """Load the current model version under ``root``."""
        return cls.read(spark, VersionedFolder(spark, root).current())
