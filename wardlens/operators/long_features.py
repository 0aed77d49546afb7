"""Convert long-format (patient, feature, value) tables to and from sparse vectors with a feature dictionary.

Feature names come from the data and their cardinality is unbounded, so the dictionary is a DataFrame. It is indexed
using range partitioning and broadcast only if it is small enough.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardlens.functions.columns import named_exprs
from wardlens.functions.vectors import sparse_vector
from wardlens.operators.joins import Lookup
from wardlens.operators.ordering import with_rank
from wardlens.records import union_all
from wardlens.runtime import collect_bounded, materialize


@dataclass(frozen=True)
class FeatureVectors:
    """Sparse ``features`` vectors of size ``dimension`` per ``patient_id``, with a name-to-``feature_id`` dictionary."""

    vectors: DataFrame
    dictionary: Lookup
    dimension: int

    def names(self, limit: int) -> tuple[str, ...]:
        """Return the feature names in index order. Raise an error if there are more than ``limit``."""
        rows = collect_bounded(
            self.dictionary.rows.select("feature_id", "feature"), limit, "features"
        )
        return tuple(name for _, name in sorted(rows))

    def long(self) -> DataFrame:
        """Explode the stored vector entries into rows of ``patient_id``, ``feature_id``, ``feature`` and ``value``."""
        vector_struct = F.unwrap_udt("features")
        entries = F.inline(
            F.arrays_zip(vector_struct["indices"], vector_struct["values"])
        ).alias("feature_id", "value")
        named_entries = self.dictionary.join(
            self.vectors.select("patient_id", entries), ["feature_id"]
        )
        return named_entries.select("patient_id", "feature_id", "feature", "value")


def vectorize(*tables: DataFrame) -> FeatureVectors:
    """Build one sparse vector per patient from the ``patient_id``, ``feature`` and ``value`` rows of all ``tables``.

    Features are indexed from 0 in code point order. Zeros are stored explicitly and null values are treated as missing.
    Raises ``ValueError`` if a value has a null patient or feature, or if a (patient, feature) pair has multiple values.
    """
    combined = union_all(
        table.selectExpr("patient_id", "feature", "double(value) AS value")
        for table in tables
    )
    grouped = combined.where("value IS NOT NULL").groupBy("patient_id", "feature")
    feature_values = materialize(
        grouped.agg(*named_exprs(value="max(value)", copies="count(*)"))
    )
    if invalid := feature_values.where(
        "copies > 1 OR patient_id IS NULL OR feature IS NULL"
    ).first():
        raise ValueError(
            f"patient {invalid.patient_id!r} has {invalid.copies} values of the feature {invalid.feature!r}"
        )

    ranked = with_rank(
        feature_values.groupBy("feature").agg(*named_exprs(record_count="count(*)")),
        ["feature"],
    )
    dictionary = Lookup.store(
        ranked.selectExpr("feature", "int(rank - 1) AS feature_id", "record_count")
    )
    dimension = dictionary.rows.count()
    vectors = (
        dictionary.join(feature_values, ["feature"])
        .groupBy("patient_id")
        .agg(
            *named_exprs(entries="sort_array(collect_list(struct(feature_id, value)))")
        )
        .select(
            "patient_id",
            sparse_vector(dimension, "entries.feature_id", "entries.value").alias(
                "features"
            ),
        )
    )
    return FeatureVectors(materialize(vectors), dictionary, dimension)
