"""Count rows and detect keys with skewed time blocks in one pass, so that only those keys need skew handling."""

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from wardlens.functions.codes import is_one_of
from wardlens.functions.columns import named_exprs
from wardlens.functions.times import time_bucket

KEY_BUCKETS = 1024


class BlockStats(NamedTuple):
    """Total row ``counts``, and the largest block size (``fullest``) for each value of the SQL expression ``bucket``.

    Keys are tracked only by hash bucket, so the statistics stay small regardless of key cardinality.
    """

    counts: Mapping[str, int]
    bucket: str
    fullest: Mapping[int, int]

    def crowded(self, max_rows: float) -> Column:
        """Return whether a row's key, or another in its hash bucket, has more than ``max_rows`` rows in any block."""
        return is_one_of(
            self.bucket,
            sorted(bucket for bucket, size in self.fullest.items() if size > max_rows),
        )


def collect_block_stats(
    df: DataFrame, keys: Sequence[str], hours: int, flags: Sequence[str] = ()
) -> BlockStats:
    """Count rows in total (``entries``), per flag in ``flags``, and per key in each time block of ``hours`` hours."""
    bucket_sql = f"pmod(xxhash64({', '.join(keys)}), {KEY_BUCKETS})"
    count_exprs = {
        "entries": "count(*)",
        **{flag: f"count_if({flag})" for flag in flags},
    }
    total_exprs = named_exprs(
        **{name: f"sum({name})" for name in count_exprs}, fullest="max(entries)"
    )
    block_counts = df.groupBy(*keys, time_bucket("ts", hours)).agg(
        *named_exprs(**count_exprs)
    )
    bucket_rows = (
        block_counts.groupBy(*named_exprs(bucket=bucket_sql))
        .agg(*total_exprs)
        .collect()
    )
    max_sizes = {row.bucket: row.fullest for row in bucket_rows}
    return BlockStats(
        {name: sum(row[name] for row in bucket_rows) for name in count_exprs},
        bucket_sql,
        max_sizes,
    )
