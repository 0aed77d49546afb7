"""Patient feature arrays and their conversion to long-format tables and Spark ML vectors.

Features are indexed by name in code point order, so indices are deterministic across runs. Names come from the
study rules rather than the data, so the feature count does not grow with data volume.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.codes import string_array_sql
from wardlens.functions.columns import evaluate_once
from wardlens.functions.vectors import sparse_vector, stored_indices
from wardlens.runtime import materialize


@dataclass(frozen=True)
class PatientFeatures:
    """One row per patient, with a ``feature_values`` array aligned to ``names``. Missing features are null."""

    rows: DataFrame
    names: tuple[str, ...]

    def occurring_names(self) -> tuple[str, ...]:
        """Return the names of features that are non-null for at least one patient."""
        count_exprs = (
            f"count(feature_values[{index}])" for index in range(len(self.names))
        )
        return tuple(
            name
            for name, count in zip(
                self.names, self.rows.selectExpr(*count_exprs).first()
            )
            if count
        )

    def stored(self) -> "PatientFeatures":
        """Materialize the features so model passes never reread the source records, and drop all-null features."""
        materialized = PatientFeatures(materialize(self.rows), self.names)
        return materialized.aligned(materialized.occurring_names())

    def aligned(self, names: Sequence[str]) -> "PatientFeatures":
        """Reindex the values to match ``names``. New features are null and unlisted features are dropped."""
        if tuple(names) == self.names:
            return self
        value_exprs = {
            name: f"feature_values[{index}]" for index, name in enumerate(self.names)
        }
        values = F.expr(
            f"CAST(array({', '.join(value_exprs.get(name, 'NULL') for name in names)}) AS ARRAY<DOUBLE>)"
        )
        return PatientFeatures(
            self.rows.withColumn("feature_values", values), tuple(names)
        )

    def where(self, condition: str) -> "PatientFeatures":
        return PatientFeatures(self.rows.where(condition), self.names)

    def counted(self, output_col: str) -> "PatientFeatures":
        """Add each patient's non-null feature count as ``output_col``."""
        return PatientFeatures(
            self.rows.withColumn(
                output_col, F.expr("size(array_compact(feature_values))")
            ),
            self.names,
        )

    def preview(self, num_patients: int = 2) -> "PatientFeatures":
        """Return the patients with the lowest IDs as a deterministic preview."""
        return PatientFeatures(
            self.rows.orderBy("patient_id").limit(num_patients), self.names
        )

    def cells(self) -> DataFrame:
        """Explode to one row per patient and feature, with ``feature_id``, ``feature`` and ``value`` (null if missing)."""
        exploded = self.rows.selectExpr(
            "* EXCEPT (feature_values)",
            "posexplode(feature_values) AS (feature_id, value)",
        )
        return exploded.selectExpr(
            "*", f"{string_array_sql(self.names)}[feature_id] AS feature"
        )

    def long(self) -> DataFrame:
        """Return the non-null feature values in long format."""
        return self.cells().where("value IS NOT NULL")

    def by_name(self) -> DataFrame:
        """Return patients with a name-to-value ``feature_map``, which can be stored and read without ``names``."""
        map_sql = f"map_from_arrays({string_array_sql(self.names)}, feature_values)"
        non_null_map_sql = f"map_filter({map_sql}, (name, value) -> value IS NOT NULL)"
        return self.rows.selectExpr(
            "* EXCEPT (feature_values)", f"{non_null_map_sql} AS feature_map"
        )

    def sparse(self) -> DataFrame:
        """Return patients with a sparse ``features`` vector whose active entries are exactly the non-null features."""
        entries_sql = "transform(feature_values, (value, id) -> IF(value IS NULL, NULL, struct(id, value)))"
        return (
            self.rows.selectExpr(
                "* EXCEPT (feature_values)", f"array_compact({entries_sql}) AS entries"
            )
            .withColumn(
                "features",
                sparse_vector(len(self.names), "entries.id", "entries.value"),
            )
            .drop("entries")
        )

    def dense(self) -> DataFrame:
        """Return patients with a dense ``features`` vector, filling nulls with 0. This is the cheaper model input."""
        vector = array_to_vector(
            F.expr("transform(feature_values, value -> coalesce(value, 0D))")
        )
        return self.rows.withColumn("features", vector).drop("feature_values")


def vectors_to_arrays(vectors: DataFrame) -> DataFrame:
    """Replace the ``features`` vector with an array column ``point``, which SQL expressions can read."""
    return vectors.withColumn("point", vector_to_array(F.col("features"))).drop(
        "features"
    )


def explode_vectors(vectors: DataFrame, index_col: str = "feature_id") -> DataFrame:
    """Explode each vector to one row per element, with its 0-based index and ``value``."""
    return vectors_to_arrays(vectors).selectExpr(
        "* EXCEPT (point)", f"posexplode(point) AS ({index_col}, value)"
    )


def with_active_indices(vectors: DataFrame) -> DataFrame:
    """Add ``stored``, the indices of each sparse vector's explicitly stored values."""
    return vectors.select("*", evaluate_once(stored=stored_indices("features")))


def attach_labels(vectors: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join vectors and labels into training examples with ``patient_id``, ``label`` and ``features``."""
    examples = vectors.select("patient_id", "features").join(
        labels.select("patient_id", "label"), "patient_id"
    )
    return examples.select("patient_id", "label", "features")
