"""Deterministic sampling based on a hash of the row key.

Unlike ``rand`` and ``randomSplit``, the values do not depend on row order or partitioning, so they are reproducible
across task retries and changes to the input file layout.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardlens.functions.codes import quoted

FRACTION_BITS = 53


def uniform(salt: str, seed: int, key: str) -> Column:
    """Return a uniform value in [0, 1) for each key. Different salts produce independent samples."""
    hash_sql = f"xxhash64({quoted(salt)}, {seed}L, {key})"
    return F.expr(
        f"shiftrightunsigned({hash_sql}, {64 - FRACTION_BITS}) / {2**FRACTION_BITS}D"
    )
