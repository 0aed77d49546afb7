"""Arithmetic on ``TIMESTAMP_NTZ`` values.

``date_trunc``, ``unix_micros`` and ``timestampdiff`` depend on the session time zone and its DST rules. These
expressions use only interval arithmetic, so their results are the same in every session.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
MICROS_PER_HOUR = 3_600_000_000


def epoch_micros(timestamp: str) -> Column:
    return F.expr(f"(({timestamp}) - {EPOCH}) DIV INTERVAL '0.000001' SECOND")


def time_bucket(timestamp: str, hours: int) -> Column:
    """Return the index of the timestamp's ``hours``-wide bucket. The index is non-decreasing over time."""
    return F.expr(f"(({timestamp}) - {EPOCH}) DIV INTERVAL {hours} HOURS")


def interval_index(timestamp: str, cutoffs: Sequence[datetime]) -> Column:
    """Count the ``cutoffs`` at or before the timestamp. Return 0 for a null timestamp."""
    return F.expr(
        " + ".join(
            f"IF({timestamp} >= TIMESTAMP_NTZ '{cutoff}', 1, 0)" for cutoff in cutoffs
        )
        or "0"
    )


def hours_between(start: str, end: str) -> Column:
    """Return the fractional hours from ``start`` to ``end``."""
    return F.expr(
        f"(({end} - {start}) DIV INTERVAL '0.000001' SECOND) / {MICROS_PER_HOUR}"
    )
