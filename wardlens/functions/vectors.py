"""Build and read Spark ML vectors entirely in the JVM."""

from collections.abc import Iterable

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

SPARSE_TYPE_TAG = 0


def sparse_vector(size: int, indices: str, values: str) -> Column:
    """Build a sparse vector from ascending ``indices`` and their ``values``, preserving explicit zeros.

    Spark cannot cast a struct to a vector, but ``from_json`` can build one, and doubles round-trip through JSON exactly.
    """
    fields = f"'type', {SPARSE_TYPE_TAG}, 'size', {size}, 'indices', {indices}, 'values', {values}"
    vector_json = F.expr(f"to_json(named_struct('vector', named_struct({fields})))")
    return F.from_json(vector_json, StructType().add("vector", VectorUDT()))["vector"]


def stored_indices(vector: str) -> Column:
    """Return the stored indices of a sparse vector, or null for a dense vector."""
    return F.unwrap_udt(vector)["indices"]


def dot(values: str, weights: Iterable[float], intercept: float = 0.0) -> Column:
    """Return the dot product of an array and fixed weights, plus ``intercept``.

    Terms are summed in index order, so identical arrays produce identical results.
    """
    weight_literals = ", ".join(f"{float(weight)!r}D" for weight in weights)
    terms = f"zip_with({values}, array({weight_literals}), (value, weight) -> value * weight)"
    return F.expr(
        f"aggregate({terms}, {float(intercept)!r}D, (total, term) -> total + term)"
    )
